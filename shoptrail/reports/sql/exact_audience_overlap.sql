-- The true numbers that the device sketches estimate.
WITH audiences AS (
    SELECT site_id, list(DISTINCT maid) AS devices FROM {{annotated_logs}} WHERE maid <> '' GROUP BY site_id
)
SELECT a.site_id AS site_a, b.site_id AS site_b, list_unique(a.devices || b.devices)::BIGINT AS either_devices,
    len(a.devices) + len(b.devices) - either_devices AS shared_devices
FROM audiences AS a JOIN audiences AS b ON a.site_id < b.site_id
