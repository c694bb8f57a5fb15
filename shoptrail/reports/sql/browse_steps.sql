-- How often a view of one item was directly followed by a view of another.
SELECT shopping_id, item_code AS source, target, count(*) AS weight
FROM (
    SELECT *, lead(item_code) OVER viewed AS target, lead(event_at) OVER viewed AS next_at
    FROM (
        SELECT DISTINCT shopping_id, user_id, event_at, item_code FROM {{timed_activity}}
        WHERE log_type = 'view' AND user_id IS NOT NULL AND item_code IS NOT NULL AND event_at IS NOT NULL
    )
    WINDOW viewed AS (PARTITION BY shopping_id, user_id ORDER BY event_at, item_code)
)
WHERE target <> item_code AND date_diff('second', event_at, next_at) <= 1800
GROUP BY ALL
