WITH spellings AS (
    SELECT *, regexp_replace(lower(trim(regexp_replace(code, '(?s)[?#].*', ''), E' \t\r\n')), '^0+(.)', '\1') AS plain
    FROM (
        SELECT siteseq, productCode AS code, lost_rows, lost_purchases FROM {{unmatched_product_codes}}
        UNION
        SELECT shopping_id, item_code, NULL, NULL FROM item_categories
    )
)
SELECT siteseq, lost.code AS productCode, min(known.code) AS item_code, lost.lost_rows, lost.lost_purchases
FROM spellings AS lost JOIN spellings AS known USING (siteseq, plain)
WHERE lost.lost_rows IS NOT NULL AND known.lost_rows IS NULL AND plain <> ''
GROUP BY ALL
HAVING count(*) = 1
