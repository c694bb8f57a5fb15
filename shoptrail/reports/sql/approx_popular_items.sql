SELECT shopping_id, item_code, count(*) AS view_rows, (sum(view_rows) OVER ())::BIGINT AS total_rows
FROM activity_history
WHERE log_type = 'view' AND item_code IS NOT NULL
GROUP BY shopping_id, item_code
QUALIFY view_rows >= 0.002 * total_rows
