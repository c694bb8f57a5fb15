WITH checked AS (
    SELECT site_id, event_at::DATE AS event_date, EXISTS (
        SELECT 1 FROM {{rules_from_config}} AS rules
        WHERE rules.site_id = logs.site_id AND rules.logtype = logs.logtype
            AND json_extract_string(payload, '/' || code_key) IS NOT NULL
            AND json_extract_string(payload, '/' || name_key) IS NOT NULL) AS fits
    FROM {{annotated_logs}} AS logs
    WHERE event_at IS NOT NULL AND logtype IN ('view', 'cart', 'purchase') AND site_id IN {{listed_sites}}
)
SELECT site_id, event_date, count(*) AS log_rows, count(*) FILTER (fits) AS fitting_rows,
    log_rows >= 5 AND 2 * fitting_rows < log_rows AS drifted
FROM checked
GROUP BY site_id, event_date
