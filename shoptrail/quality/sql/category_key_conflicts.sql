SELECT shopping_id, item_code, sum(copies)::BIGINT AS category_rows, count(*) AS filings,
    count(DISTINCT intg_id) AS intg_ids, count(DISTINCT item_name) AS item_names
FROM (SELECT *, count(*) AS copies FROM item_categories GROUP BY ALL)
WHERE shopping_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY shopping_id, item_code
HAVING category_rows > 1
