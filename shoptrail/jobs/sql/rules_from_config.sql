SELECT DISTINCT log_format, site_id, logtype, code_key, name_key, code_in_url
FROM (SELECT log_format, unnest(site_ids) AS site_id FROM site_formats)
JOIN payload_keys USING (log_format)
WHERE site_id IS NOT NULL
