SELECT substring(coalesce(userid, maid), 1, 100) AS user_id, siteseq AS shopping_id,
    strftime(event_at, '%Y-%m-%d') AS transaction_date, strftime(event_at, '%H:%M:%S') AS transaction_time,
    logtype AS log_type, item_code
FROM (
    SELECT *, productCode AS item_code FROM {{product_mentions}} WHERE productCode IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM {{selected_logs}} WHERE logtype = 'login'
)
GROUP BY ALL
