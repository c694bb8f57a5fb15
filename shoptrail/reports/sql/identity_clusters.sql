WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT DISTINCT site_id, userid, maid FROM {{annotated_logs}}
        WHERE site_id IS NOT NULL AND userid <> '' AND maid <> ''
    )
    QUALIFY count(*) OVER (PARTITION BY maid) <= 20
),
reachable AS (
    SELECT maid, maid AS origin FROM links
    UNION
    SELECT far.maid, origin
    FROM reachable JOIN links AS near USING (maid) JOIN links AS far USING (site_id, userid)
    WHERE origin < far.maid
)
SELECT DISTINCT site_id, userid, cluster_id,
    count(DISTINCT (site_id, userid)) OVER (PARTITION BY cluster_id) AS accounts,
    count(DISTINCT maid) OVER (PARTITION BY cluster_id) AS devices
FROM links JOIN (SELECT maid, min(origin) AS cluster_id FROM reachable GROUP BY maid) USING (maid)
