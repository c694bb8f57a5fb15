SELECT shopping_id, intg_cat1,
    row_number() OVER (
        PARTITION BY shopping_id, intg_cat1 ORDER BY purchases DESC, buyers DESC, item_code)::INT AS place,
    item_code, purchases, buyers
FROM (
    SELECT shopping_id, intg_cat1, item_code,
        count(DISTINCT [user_id, transaction_date, transaction_time]) AS purchases, count(DISTINCT user_id) AS buyers
    FROM activity_history
    WHERE log_type = 'purchase' AND item_code IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
