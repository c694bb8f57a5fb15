SELECT *, actions / sum(actions) OVER (PARTITION BY shopping_id, log_type) AS share
FROM (
    SELECT shopping_id, log_type, isodow(event_at)::INT AS day_of_week, hour(event_at)::INT AS hour_of_day,
        count(*) AS actions
    FROM (SELECT DISTINCT user_id, shopping_id, log_type, event_at FROM {{timed_activity}})
    WHERE event_at IS NOT NULL
    GROUP BY ALL
)
