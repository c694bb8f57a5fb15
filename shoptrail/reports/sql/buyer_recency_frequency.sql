WITH activity AS {{timed_activity}},
buyers AS (
    SELECT shopping_id, user_id, count(DISTINCT event_at) AS purchases,
        ((SELECT max(event_date) FROM activity) - max(event_date))::INT AS recency_days
    FROM activity
    WHERE log_type = 'purchase' AND user_id IS NOT NULL AND event_at IS NOT NULL
    GROUP BY shopping_id, user_id
)
SELECT *,
    (1 + 5 * (rank() OVER (shop ORDER BY purchases) - 1) // count(*) OVER shop)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (shop ORDER BY recency_days DESC) - 1) // count(*) OVER shop)::INT AS recency_score
FROM buyers
WINDOW shop AS (PARTITION BY shopping_id)
