WITH mentions AS (
    SELECT substring(coalesce(userid, maid), 1, 100) AS USER_ID, siteseq AS SHOPPING_ID,
        strftime(event_at, '%Y-%m-%d') AS TRANSACTION_DATE, strftime(event_at, '%H:%M:%S') AS TRANSACTION_TIME,
        logtype AS LOG_TYPE, productCode, event_at
    FROM {{product_mentions}}
)
SELECT mentions.* EXCLUDE (productCode, event_at),
    intg_id AS INTG_ID, item_code AS ITEM_CODE, item_name AS ITEM_NAME,
    cat1 AS CAT1, cat2 AS CAT2, cat3 AS CAT3, cat4 AS CAT4,
    intg_cat1 AS INTG_CAT1, intg_cat2 AS INTG_CAT2, intg_cat3 AS INTG_CAT3, intg_cat4 AS INTG_CAT4
FROM mentions
JOIN {{category_versions}} AS versions ON versions.shopping_id = mentions.SHOPPING_ID AND item_code = productCode
WHERE coalesce(event_at >= valid_from, true) AND (valid_to IS NULL OR event_at < valid_to)
UNION BY NAME
SELECT * EXCLUDE (productCode, event_at) FROM mentions WHERE LOG_TYPE = 'login'
