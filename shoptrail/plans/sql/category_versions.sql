WITH deciding AS (
    SELECT *, date_trunc('second', updated_at) AS valid_from FROM category_updates
    WHERE shopping_id IS NOT NULL AND item_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shopping_id, item_code, valid_from ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT item_categories.*, NULL::TIMESTAMP AS valid_from, min(deciding.valid_from) AS valid_to
FROM item_categories LEFT JOIN deciding USING (shopping_id, item_code)
WHERE shopping_id IS NOT NULL AND item_code IS NOT NULL
GROUP BY ALL
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, updated_at, is_deleted),
    lead(valid_from) OVER (PARTITION BY shopping_id, item_code ORDER BY valid_from) AS valid_to
FROM deciding
QUALIFY NOT is_deleted
