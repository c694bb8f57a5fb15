SELECT (4 - bit_count(grouping(intg_cat1, intg_cat2, intg_cat3, intg_cat4)))::INT AS depth,
    intg_cat1, intg_cat2, intg_cat3, intg_cat4,
    count(DISTINCT event) FILTER (log_type = 'view') AS views,
    count(DISTINCT event) FILTER (log_type = 'cart') AS carts,
    count(DISTINCT event) FILTER (log_type = 'purchase') AS purchases,
    count(DISTINCT [shopping_id, user_id]) FILTER (user_id IS NOT NULL) AS users
FROM (SELECT *, [user_id, shopping_id, transaction_date, transaction_time, item_code] AS event FROM activity_history)
WHERE item_code IS NOT NULL AND log_type IN ('view', 'cart', 'purchase')
GROUP BY ROLLUP (intg_cat1, intg_cat2, intg_cat3, intg_cat4)
HAVING count(*) > 0
