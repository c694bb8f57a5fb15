SELECT log_format, siteseq, logtype, count(*) AS selected_rows,
    count(*) FILTER (productCode IS NOT NULL AND productName IS NULL) AS codes_lost,
    count(*) FILTER (regexp_matches(productCode, '[^"],+|,+[^"]')) AS codes_altered,
    count(*) FILTER (regexp_matches(productName, '[^"],+|,+[^"]')) AS names_altered,
    count(*) FILTER (len(string_split(regexp_replace(productCode, '[^"],+|,+[^"]', '', 'g'), ','))
        <> len(string_split(regexp_replace(productName, '[^"],+|,+[^"]', '', 'g'), ','))) AS unequal_lists
FROM {{selected_logs}}
GROUP BY ALL
