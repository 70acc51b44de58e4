-- uses: host_history
SELECT host_id, oldest ->> 'host' AS hostname, oldest ->> 'name' AS display_name,
    if((oldest ->> 'status') = '0', 'Enabled', 'Disabled') AS status,
    CASE oldest ->> 'available' WHEN '1' THEN 'Available' WHEN '2' THEN 'Unavailable'
        ELSE 'Unknown' END AS available,
    coalesce(oldest ->> '$.interfaces[0].ip', '') AS ip_address,
    coalesce(array_to_string(oldest ->> '$.groups[*].name', ', '), '') AS host_groups,
    coalesce(array_to_string(oldest ->> '$.parentTemplates[*].name', ', '), '') AS templates
FROM host_history
