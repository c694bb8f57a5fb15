-- Every item, with its common top category if its filings agree on one.
SELECT shopping_id, item_code, CASE WHEN count(DISTINCT intg_cat1) = 1 THEN min(intg_cat1) END AS known_cat1
FROM item_categories
WHERE shopping_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY ALL
