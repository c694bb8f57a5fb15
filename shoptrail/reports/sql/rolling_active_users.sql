WITH visits AS (
    SELECT DISTINCT shopping_id, user_id, event_date,
        min(event_date) OVER (PARTITION BY shopping_id, user_id) AS first_date
    FROM {{timed_activity}}
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)
SELECT shopping_id, activity_date,
    count(DISTINCT user_id) FILTER (event_date = activity_date) AS users_1d,
    count(DISTINCT user_id) FILTER (event_date > activity_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_date = activity_date) AS new_users
FROM (SELECT DISTINCT shopping_id, event_date AS activity_date FROM visits)
JOIN visits USING (shopping_id)
WHERE event_date BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL
