WITH activity AS {{timed_activity}}
SELECT shopping_id, item_code, max(event_date) AS last_active,
    ((SELECT max(event_date) FROM activity) - last_active)::INT AS idle_days
FROM item_categories
LEFT JOIN (SELECT * FROM activity WHERE log_type IN ('view', 'cart', 'purchase')) USING (shopping_id, item_code)
WHERE shopping_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY shopping_id, item_code
HAVING last_active IS NULL OR last_active <= (SELECT max(event_date) FROM activity) - 30
