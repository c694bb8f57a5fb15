-- The ids that stand in any site list.
SELECT DISTINCT site_id
FROM site_formats, unnest(site_ids) AS ids(site_id)
WHERE site_id IS NOT NULL
