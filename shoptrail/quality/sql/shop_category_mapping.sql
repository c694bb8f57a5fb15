WITH filed AS (
    SELECT *, count(DISTINCT item_code) OVER (PARTITION BY shopping_id, cat1, cat2) AS items
    FROM item_categories
    WHERE shopping_id IS NOT NULL AND item_code IS NOT NULL AND cat1 IS NOT NULL AND intg_cat1 IS NOT NULL
)
SELECT shopping_id, cat1, cat2, intg_cat1, intg_cat2, items,
    count(DISTINCT item_code) AS mapped_items, mapped_items / items AS agreement
FROM filed
GROUP BY shopping_id, cat1, cat2, intg_cat1, intg_cat2, items
QUALIFY row_number() OVER (
    PARTITION BY shopping_id, cat1, cat2 ORDER BY mapped_items DESC, intg_cat1, intg_cat2 NULLS LAST) = 1
