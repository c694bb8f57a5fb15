SELECT siteseq, logtype, payload_key, count(*) AS key_rows,
    count(*) FILTER (value_type = 'VARCHAR') AS string_rows,
    count(*) FILTER (value_type = 'ARRAY') AS array_rows,
    count(*) FILTER (value_type = 'NULL') AS null_rows
FROM (
    SELECT siteseq, logtype, unnest(json_keys(payload)) AS payload_key, unnest(json_type(payload, '$.*')) AS value_type
    FROM {{annotated_logs}}
)
GROUP BY ALL
