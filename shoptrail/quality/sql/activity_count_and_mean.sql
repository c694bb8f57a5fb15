SELECT (SELECT count(*) FROM activity_history) AS row_count,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_history)) AS distinct_rows,
    count(*) AS purchases, avg(items) AS mean_items
FROM (
    SELECT count(DISTINCT item_code) AS items
    FROM activity_history
    WHERE log_type = 'purchase' AND item_code IS NOT NULL
    GROUP BY user_id, shopping_id, transaction_date, transaction_time
)
