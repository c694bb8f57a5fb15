-- One row per log row and rule, with product code and name as sent.
SELECT logs.*, log_format, code_key, name_key, code_in_url,
    CASE WHEN code_in_url
        THEN string_split(json_extract_string(payload, '/' || code_key), '/')[-1]
        ELSE json_extract_string(payload, '/' || code_key) END AS productCode,
    json_extract_string(payload, '/' || name_key) AS productName
FROM {{annotated_logs}} AS logs
JOIN {{rules_from_config}} AS rules USING (site_id, logtype)
