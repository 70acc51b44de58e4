-- uses: host_history
SELECT host_id, oldest ->> 'host' AS hostname, oldest ->> 'name' AS display_name,
    coalesce(oldest ->> '$.groups[0].name', '') AS host_group,
    if((newest ->> 'status') = '0', 'Monitored', 'Unmonitored') AS status,
    CASE newest ->> 'available' WHEN '1' THEN 'Available' WHEN '2' THEN 'Unavailable'
        ELSE 'Unknown' END AS available,
    coalesce(oldest ->> '$.interfaces[0].ip', '') AS ip_address,
    coalesce(oldest ->> '$.interfaces[0].dns', '') AS dns,
    coalesce(nullif(oldest ->> '$.inventory.os_full', ''), oldest ->> '$.inventory.os', '') AS os,
    coalesce(oldest ->> '$.inventory.hardware', '') AS hardware,
    coalesce(oldest ->> '$.inventory.location', '') AS location,
    ((oldest ->> 'maintenance_status') = '1') IS TRUE AS in_maintenance,
    coalesce(oldest ->> 'error', '') AS error, last_seen_at
FROM host_history
