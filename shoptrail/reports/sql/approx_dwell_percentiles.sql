WITH events AS (
    SELECT DISTINCT shopping_id, user_id, log_type, event_at FROM {{timed_activity}} WHERE event_at IS NOT NULL
),
dwells AS (
    SELECT seen.shopping_id, date_diff('second', seen.event_at, later.event_at) AS dwell
    FROM events AS seen
    ASOF JOIN events AS later
        ON later.shopping_id = seen.shopping_id AND later.user_id = seen.user_id AND later.event_at > seen.event_at
    WHERE seen.log_type = 'view' AND dwell <= 1800
)
SELECT shopping_id, count(*) AS dwells,
    quantile_disc(dwell, 0.5) AS p50, quantile_disc(dwell, 0.9) AS p90, quantile_disc(dwell, 0.99) AS p99
FROM dwells
GROUP BY shopping_id
