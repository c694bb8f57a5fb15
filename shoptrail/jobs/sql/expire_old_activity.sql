WITH activity AS {{timed_activity}}
SELECT 'detail' AS store, * EXCLUDE (event_date, event_at), NULL::BIGINT AS events, NULL::BIGINT AS users
FROM activity
WHERE event_date IS NULL OR event_date >= DATE '2019-04-01'
UNION ALL BY NAME
SELECT 'totals' AS store, shopping_id, transaction_date, log_type, item_code,
    count(DISTINCT (user_id, transaction_time)) AS events, count(DISTINCT user_id) AS users
FROM activity
WHERE event_date < DATE '2019-04-01'
GROUP BY ALL
