-- The users known before the last 14 days, and whether they bought in those days.
SELECT shopping_id, user_id, bool_or(is_held_out AND log_type = 'purchase') AS bought
FROM (
    SELECT *, event_date > max(event_date) OVER () - 14 AS is_held_out
    FROM {{timed_activity}}
    WHERE user_id IS NOT NULL AND event_date IS NOT NULL
)
GROUP BY shopping_id, user_id
HAVING NOT bool_and(is_held_out)
