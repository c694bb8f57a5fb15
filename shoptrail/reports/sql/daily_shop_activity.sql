SELECT shopping_id, transaction_date,
    count(*) FILTER (log_type = 'login' AND item_code IS NULL) AS logins,
    count(*) FILTER (log_type = 'view') AS views,
    count(*) FILTER (log_type = 'cart') AS carts,
    count(*) FILTER (log_type = 'purchase') AS items_bought,
    count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (log_type = 'purchase') AS buyers,
    buyers / nullif(users, 0) AS buyer_share
FROM (
    SELECT DISTINCT user_id, shopping_id, transaction_date, transaction_time, log_type, item_code
    FROM activity_history
)
GROUP BY shopping_id, transaction_date
