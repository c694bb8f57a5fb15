WITH gaps AS (
    SELECT shopping_id, regexp_full_match(coalesce(COLUMNS(* EXCLUDE (shopping_id)), ''), ' *') AS '\0'
    FROM (SELECT DISTINCT * FROM item_categories)
)
SELECT shopping_id, count(*) AS filings,
    count(*) FILTER (item_code) AS no_code, count(*) FILTER (item_name) AS no_name,
    count(*) FILTER (intg_id) AS no_intg_id, count(*) FILTER (intg_cat1) AS no_intg_cat1,
    count(*) FILTER (
        [cat1, cat2, cat3, cat4] <> list_sort([cat1, cat2, cat3, cat4])
        OR [intg_cat1, intg_cat2, intg_cat3, intg_cat4] <> list_sort([intg_cat1, intg_cat2, intg_cat3, intg_cat4])
    ) AS path_gaps
FROM gaps
GROUP BY shopping_id
