WITH events AS (
    SELECT DISTINCT shopping_id, user_id, event_at, log_type, item_code FROM {{timed_activity}}
    WHERE user_id IS NOT NULL AND event_at IS NOT NULL
),
pauses AS (
    SELECT *, event_at - lag(event_at) OVER (PARTITION BY shopping_id, user_id ORDER BY event_at) AS pause FROM events
),
numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 1800 SECOND)
        OVER (PARTITION BY shopping_id, user_id ORDER BY event_at)::INT AS session_no
    FROM pauses
)
SELECT shopping_id, user_id, session_no, min(event_at) AS started_at, max(event_at) AS ended_at,
    count(*) AS event_count, count(*) FILTER (log_type = 'view') AS views,
    count(*) FILTER (log_type = 'cart') AS carts, count(*) FILTER (log_type = 'purchase') AS items_bought
FROM numbered
GROUP BY ALL
