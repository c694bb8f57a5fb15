SELECT * FROM (
    SELECT maid, siteseq, userid, custid, "timestamp", logtype, custom, yyyymm,
        CASE
            WHEN site_id IS NULL THEN 'bad_site'
            WHEN site_id NOT IN {{listed_sites}} THEN 'unlisted_site'
            WHEN logtype IS NULL OR logtype NOT IN ('login', 'purchase', 'cart', 'view') THEN 'other_logtype'
            WHEN event_at IS NULL THEN 'bad_time'
            WHEN userid IS NULL AND maid IS NULL THEN 'no_user'
            WHEN logtype <> 'login' AND payload IS NULL THEN 'bad_payload'
        END AS reason
    FROM {{annotated_logs}}
)
WHERE reason IS NOT NULL
