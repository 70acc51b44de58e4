-- uses: load_threat_events
SELECT report_id, row_no, account, device_name, detected_at, detected_object, file_path,
    count(*) OVER same AS times_listed
FROM load_threat_events
WINDOW same AS (PARTITION BY account, username, group_name, device_name, detected_at,
    detected_object, file_path, object_type, action_detail, application, version_number,
    last_visible, last_connected_to_srv, ip_address, open_alert, ipv6_address)
QUALIFY row_number() OVER (same ORDER BY report_id, row_no) = 1
