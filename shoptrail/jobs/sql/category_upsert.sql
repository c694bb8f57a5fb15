WITH deciding AS (
    SELECT * FROM category_updates
    WHERE shopping_id IS NOT NULL AND item_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shopping_id, item_code ORDER BY updated_at DESC, update_id DESC) = 1
)
SELECT * FROM item_categories ANTI JOIN deciding USING (shopping_id, item_code)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, updated_at, is_deleted) FROM deciding WHERE NOT is_deleted
