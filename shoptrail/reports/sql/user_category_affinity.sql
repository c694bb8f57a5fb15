SELECT shopping_id, user_id,
    row_number() OVER (PARTITION BY shopping_id, user_id ORDER BY event_count DESC, intg_cat1)::INT AS place,
    intg_cat1, event_count, event_count / sum(event_count) OVER (PARTITION BY shopping_id, user_id) AS share
FROM (
    SELECT shopping_id, user_id, intg_cat1,
        count(DISTINCT [transaction_date, transaction_time, log_type, item_code]) AS event_count
    FROM activity_history
    WHERE user_id IS NOT NULL AND intg_cat1 IS NOT NULL AND log_type IN ('view', 'cart', 'purchase')
    GROUP BY ALL
)
QUALIFY place <= 3
