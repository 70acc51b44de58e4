-- uses: asset_directory_match, sync_hosts, sync_problems, load_threat_events
SELECT computer_name, enabled,
    (SELECT min(asset_tag) FROM asset_directory_match WHERE ad_computer_name = computer_name)
        AS asset_tag,
    (SELECT protection_status FROM endpoint_devices WHERE lower(device_name) = lower(computer_name)
        ORDER BY last_visible DESC NULLS LAST, device_id LIMIT 1) AS protection_status,
    EXISTS (FROM sync_hosts WHERE lower(hostname) = lower(computer_name)) AS in_monitoring,
    (SELECT count(*) FROM sync_problems
        WHERE status = 'PROBLEM' AND lower(host_technical) = lower(computer_name)) AS active_alerts,
    (SELECT max(severity_level) FROM sync_problems
        WHERE status = 'PROBLEM' AND lower(host_technical) = lower(computer_name))
        AS max_severity_level,
    (SELECT count(*) FROM load_threat_events WHERE lower(device_name) = lower(computer_name))
        AS detection_count
FROM sync_directory_computers
