WITH lists AS (
    SELECT *, list_transform(
        [json_extract(payload, '/' || code_key), json_extract(payload, '/' || name_key)],
        lambda sent: CASE coalesce(json_type(sent), 'NULL')
            WHEN 'NULL' THEN []
            WHEN 'ARRAY' THEN json_extract_string(sent, '$[*]')
            ELSE [json_extract_string(sent, '$')] END) AS pair
    FROM {{selected_logs}}
)
SELECT log_format, maid, siteseq, userid, "timestamp", logtype, place::INT AS item_position,
    CASE WHEN code_in_url THEN string_split(pair[1][place], '/')[-1] ELSE pair[1][place] END AS productCode,
    pair[2][place] AS productName
FROM (SELECT *, unnest(generate_series(1, greatest(len(pair[1]), len(pair[2])))) AS place FROM lists)
