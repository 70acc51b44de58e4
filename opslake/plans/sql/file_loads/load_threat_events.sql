-- uses: threat_table_rows
WITH records AS (
    SELECT *, cells[coalesce(col['device'], col['host'], col['computer'])] AS device_name,
        if(col['account'] IS NULL, device_name, cells[col['account']]) AS account,
        list_transform(
            [coalesce(col['detected at'], col['detect']), col['last visible'],
                col['last connected']],
            lambda i: try_strptime(cells[i],
                ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S'])
        ) AS times
    FROM threat_table_rows WHERE sheet_role = 'details'
)
SELECT report_id, row_no, account, lower(regexp_replace(account, '^[^\\]*\\', '')) AS username,
    cells[col['group']] AS group_name, device_name, times[1] AS detected_at,
    cells[coalesce(col['detected object'], col['object name'])] AS detected_object,
    cells[col['path']] AS file_path,
    cells[coalesce(col['object type'], col['type'])] AS object_type,
    cells[col['action']] AS action_detail, cells[col['application']] AS application,
    cells[col['version']] AS version_number, times[2] AS last_visible,
    times[3] AS last_connected_to_srv, cells[col['ip address']] AS ip_address,
    cells[coalesce(col['open alert'], col['alert'])] AS open_alert,
    cells[col['ipv6']] AS ipv6_address
FROM records WHERE account IS NOT NULL
