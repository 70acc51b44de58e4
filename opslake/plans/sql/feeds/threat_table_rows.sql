-- The rows below each threat report's headers, with a map from header text to its leftmost column.
-- uses: scan_threat_reports, threat_report_headers
SELECT h.report_id, sheet_role, row_no, cells,
    map_from_entries(list_transform(
        ['account', 'device', 'host', 'computer', 'dangerous', 'devices infected', 'groups',
            'threats', 'first', 'last', 'group', 'detected at', 'detect', 'detected object',
            'object name', 'path', 'object type', 'type', 'action', 'application', 'version',
            'last visible', 'last connected', 'ip address', 'open alert', 'alert', 'ipv6'],
        lambda p: (p, list_position(list_transform(headers, lambda x: contains(x, p)), true))
    )) AS col
FROM threat_report_headers h
JOIN scan_threat_reports s
    ON s.report_id = h.report_id AND s.sheet_no = h.sheet_no AND row_no > header_row_no
