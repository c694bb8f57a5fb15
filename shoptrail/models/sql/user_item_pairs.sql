-- Each user's items, and whether the user met the item before the last 14 days.
SELECT shopping_id, user_id, item_code, NOT bool_and(is_held_out) AS is_training
FROM (
    SELECT *, event_date > max(event_date) OVER () - 14 AS is_held_out
    FROM {{timed_activity}}
    WHERE log_type IN ('view', 'cart', 'purchase') AND user_id IS NOT NULL AND item_code IS NOT NULL
        AND event_date IS NOT NULL
)
GROUP BY ALL
