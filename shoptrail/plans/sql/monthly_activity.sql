-- The distinct activity rows of each month folder, with their month.
WITH mentions AS (
    SELECT substring(coalesce(userid, maid), 1, 100) AS USER_ID, siteseq AS SHOPPING_ID,
        strftime(event_at, '%Y-%m-%d') AS TRANSACTION_DATE, strftime(event_at, '%H:%M:%S') AS TRANSACTION_TIME,
        logtype AS LOG_TYPE, productCode, yyyymm
    FROM {{product_mentions}}
)
SELECT mentions.* EXCLUDE (productCode, yyyymm),
    intg_id AS INTG_ID, item_code AS ITEM_CODE, item_name AS ITEM_NAME,
    cat1 AS CAT1, cat2 AS CAT2, cat3 AS CAT3, cat4 AS CAT4,
    intg_cat1 AS INTG_CAT1, intg_cat2 AS INTG_CAT2, intg_cat3 AS INTG_CAT3, intg_cat4 AS INTG_CAT4, yyyymm
FROM mentions
JOIN item_categories AS filings ON filings.shopping_id = mentions.SHOPPING_ID AND item_code = productCode
UNION BY NAME
SELECT * EXCLUDE (productCode) FROM mentions WHERE LOG_TYPE = 'login'
