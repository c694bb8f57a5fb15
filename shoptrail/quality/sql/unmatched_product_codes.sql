SELECT siteseq, productCode, count(*) AS lost_rows, count(*) FILTER (logtype = 'purchase') AS lost_purchases,
    max(yyyymm) AS last_yyyymm
FROM {{product_mentions}} AS mentions
ANTI JOIN item_categories ON shopping_id = siteseq AND item_code = productCode
WHERE logtype <> 'login' AND productCode IS NOT NULL
GROUP BY ALL
