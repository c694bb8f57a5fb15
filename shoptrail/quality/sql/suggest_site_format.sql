WITH unlisted AS (
    SELECT * FROM {{annotated_logs}}
    WHERE logtype IN ('view', 'cart', 'purchase') AND site_id IS NOT NULL AND site_id NOT IN {{listed_sites}}
),
best AS (
    SELECT site_id, log_format, count(*) AS fitting_rows
    FROM unlisted JOIN payload_keys USING (logtype)
    WHERE json_extract_string(payload, '/' || code_key) IS NOT NULL
        AND json_extract_string(payload, '/' || name_key) IS NOT NULL
    GROUP BY site_id, log_format
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY fitting_rows DESC, log_format) = 1
)
SELECT site_id, log_rows, log_format AS best_format, coalesce(fitting_rows, 0) AS fitting_rows
FROM (SELECT site_id, count(*) AS log_rows FROM unlisted GROUP BY site_id)
LEFT JOIN best USING (site_id)
