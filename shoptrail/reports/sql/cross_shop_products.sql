WITH events AS (
    SELECT DISTINCT intg_id, user_id, shopping_id, transaction_date, transaction_time, log_type, item_code
    FROM activity_history
    WHERE intg_id IS NOT NULL AND log_type IN ('view', 'purchase')
),
products AS (
    SELECT intg_id, count(DISTINCT shopping_id) AS shops, count(*) FILTER (log_type = 'purchase') AS total
    FROM events GROUP BY intg_id
)
SELECT intg_id, shopping_id, shops, count(*) FILTER (log_type = 'view') AS views,
    count(*) FILTER (log_type = 'purchase') AS purchases, purchases / nullif(total, 0) AS purchase_share
FROM events JOIN products USING (intg_id)
WHERE shops > 1
GROUP BY intg_id, shopping_id, shops, total
