WITH events AS (SELECT * FROM {{annotated_logs}} WHERE event_at IS NOT NULL AND maid <> '' AND siteseq <> ''),
anonymous AS (SELECT siteseq, maid, event_at, count(*) AS log_rows FROM events WHERE userid IS NULL GROUP BY ALL)
SELECT anonymous.*, first(known.userid ORDER BY known.event_at DESC, known.userid) AS likely_userid,
    max(known.event_at) AS seen_at
FROM anonymous
LEFT JOIN events AS known ON known.siteseq = anonymous.siteseq AND known.maid = anonymous.maid AND known.userid <> ''
    AND date_diff('second', known.event_at, anonymous.event_at) BETWEEN 0 AND 604800
GROUP BY ALL
