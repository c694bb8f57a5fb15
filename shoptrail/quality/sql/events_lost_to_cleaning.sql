WITH mentions AS (
    SELECT maid, siteseq, userid, "timestamp", logtype, productCode, 'cleaned' AS reading FROM {{product_mentions}}
    UNION ALL
    SELECT maid, siteseq, userid, "timestamp", logtype, productCode, 'strict' FROM {{product_events_strict}}
),
events AS (
    SELECT siteseq, logtype, bool_or(reading = 'cleaned') AS is_loaded, bool_or(reading = 'strict') AS is_real
    FROM mentions
    LEFT JOIN (SELECT DISTINCT "timestamp", event_at FROM {{annotated_logs}}) USING ("timestamp")
    SEMI JOIN item_categories ON shopping_id = siteseq AND item_code = productCode
    GROUP BY siteseq, logtype, substring(coalesce(userid, maid), 1, 100), event_at, productCode
)
SELECT siteseq, logtype, count(*) FILTER (is_loaded) AS loaded_events,
    count(*) FILTER (NOT is_loaded) AS lost_events, count(*) FILTER (NOT is_real) AS false_events
FROM events
GROUP BY ALL
