-- The items with three or more users, and a category to check their neighbours by.
SELECT shopping_id, item_code, min(intg_cat1) AS category
FROM activity_history
WHERE log_type IN ('view', 'cart', 'purchase') AND user_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT user_id) >= 3
