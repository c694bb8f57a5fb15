-- Log rows with the site id as text and as a number, the event time at UTC+9, and the payload
-- if it is a JSON object.
SELECT *, info.siteseq AS siteseq,
    CASE WHEN regexp_full_match(info.siteseq, ' *[+-]?\d+ *')
        THEN TRY_CAST(trim(info.siteseq) AS BIGINT) END AS site_id,
    CASE WHEN regexp_full_match(
        "timestamp", '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|\.\d{3}(Z|[+-]\d\d:\d\d))')
        THEN TRY_CAST(left("timestamp", 19) AS TIMESTAMP) + INTERVAL 9 HOUR - to_minutes(
            CASE substring("timestamp", 24, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(60 * TRY_CAST(substring("timestamp", 25, 2) AS INT)
                + TRY_CAST(substring("timestamp", 28, 2) AS INT), 0)) END AS event_at,
    CASE WHEN json_valid(custom) AND regexp_matches(custom, '^\s*\{') THEN custom END AS payload
FROM shop_logs
