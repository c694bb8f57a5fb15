-- The counts on which users are segmented.
SELECT shopping_id, user_id,
    count(DISTINCT event_at) FILTER (log_type = 'login') AS logins,
    count(DISTINCT event_at) FILTER (log_type = 'view') AS views,
    count(DISTINCT event_at) FILTER (log_type = 'cart') AS carts,
    count(DISTINCT event_at) FILTER (log_type = 'purchase') AS purchases
FROM {{timed_activity}}
WHERE user_id IS NOT NULL AND event_at IS NOT NULL
GROUP BY ALL
