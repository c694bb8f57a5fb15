WITH mentions AS {{product_mentions}},
stages AS (
    SELECT info.siteseq AS siteseq, logtype, 'log' AS stage FROM shop_logs
    UNION ALL
    SELECT siteseq, logtype, 'selected'
    FROM {{annotated_logs}} AS logs SEMI JOIN {{rules_from_config}} AS rules USING (site_id, logtype)
    UNION ALL
    SELECT siteseq, logtype, 'product' FROM mentions
    UNION ALL
    SELECT siteseq, logtype, 'matched'
    FROM mentions SEMI JOIN item_categories ON shopping_id = siteseq AND item_code = productCode
    UNION ALL
    SELECT SHOPPING_ID, LOG_TYPE, 'output' FROM {{shop_activity_job}}
)
SELECT siteseq, logtype,
    count(*) FILTER (stage = 'log') AS log_rows, count(*) FILTER (stage = 'selected') AS selected_rows,
    count(*) FILTER (stage = 'product') AS product_rows, count(*) FILTER (stage = 'matched') AS matched_rows,
    count(*) FILTER (stage = 'output') AS output_rows
FROM stages
GROUP BY ALL
