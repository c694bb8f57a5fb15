SELECT siteseq, field, sent,
    regexp_replace(regexp_replace(sent, '[^"],+|,+[^"]', '', 'g'), '^\[|\](\r\n|\r|\n)?$|"', '\1', 'g') AS cleaned,
    count(*) AS selected_rows
FROM (
    SELECT siteseq, unnest(['code', 'name']) AS field, unnest([productCode, productName]) AS sent
    FROM {{selected_logs}}
)
WHERE regexp_matches(sent, '[^"],+|,+[^"]')
GROUP BY ALL
