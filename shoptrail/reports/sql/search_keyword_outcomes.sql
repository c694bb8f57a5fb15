WITH events AS (
    SELECT * FROM {{annotated_logs}} WHERE maid <> '' AND siteseq <> '' AND event_at IS NOT NULL
),
searches AS (
    SELECT DISTINCT siteseq, maid, event_at AS searched_at,
        translate(trim(json_extract_string(payload, '/keyword'), ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS keyword
    FROM events
    WHERE logtype = 'search' AND json_type(payload, '/keyword') = 'VARCHAR' AND keyword <> ''
),
outcomes AS (
    SELECT searches.*, (
        SELECT list(logtype) FROM events
        WHERE events.siteseq = searches.siteseq AND events.maid = searches.maid
            AND event_at BETWEEN searched_at AND searched_at + INTERVAL 1800 SECOND
            AND NOT EXISTS (
                SELECT 1 FROM searches AS later
                WHERE later.siteseq = events.siteseq AND later.maid = events.maid
                    AND later.searched_at > searches.searched_at AND later.searched_at <= event_at)
    ) AS followed
    FROM searches
)
SELECT siteseq, keyword, count(*) AS searches, count(DISTINCT maid) AS devices,
    count(*) FILTER (list_contains(followed, 'view')) AS viewed,
    count(*) FILTER (list_contains(followed, 'cart')) AS carted,
    count(*) FILTER (list_contains(followed, 'purchase')) AS bought
FROM outcomes
GROUP BY ALL
