-- One row per basket and item, with the number of baskets of the item and of the shop.
SELECT *, count(*) OVER (PARTITION BY shopping_id, item_code) AS item_baskets,
    count(DISTINCT basket) OVER (PARTITION BY shopping_id) AS shop_baskets
FROM (
    SELECT DISTINCT shopping_id, item_code,
        dense_rank() OVER (ORDER BY shopping_id, user_id, transaction_date, transaction_time) AS basket
    FROM activity_history
    WHERE log_type = 'purchase' AND user_id IS NOT NULL AND item_code IS NOT NULL
        AND transaction_date IS NOT NULL AND transaction_time IS NOT NULL
)
