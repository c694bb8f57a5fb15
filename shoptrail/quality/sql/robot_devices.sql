WITH hits AS (
    SELECT DISTINCT siteseq, maid, "timestamp", logtype, custom, event_at
    FROM {{annotated_logs}}
    WHERE event_at IS NOT NULL
),
stretches AS (
    SELECT siteseq, maid, ends.event_at, count(*) AS recent, count(*) FILTER (hits.event_at = ends.event_at) AS own
    FROM (SELECT DISTINCT siteseq, maid, event_at FROM hits) AS ends
    JOIN hits USING (siteseq, maid)
    WHERE date_diff('second', hits.event_at, ends.event_at) BETWEEN 0 AND 59
    GROUP BY ALL
)
SELECT siteseq, maid, sum(own)::BIGINT AS hits, max(recent) AS peak_hits,
    first(event_at ORDER BY recent DESC, event_at) AS peak_end
FROM stretches
GROUP BY siteseq, maid
HAVING peak_hits >= 30
