-- The distinct events that name a user, an item and a valid time.
SELECT DISTINCT shopping_id, user_id, item_code, log_type, event_at
FROM {{timed_activity}}
WHERE user_id IS NOT NULL AND item_code IS NOT NULL AND event_at IS NOT NULL
