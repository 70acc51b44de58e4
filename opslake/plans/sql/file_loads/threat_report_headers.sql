-- uses: scan_threat_reports
WITH chosen AS (
    SELECT report_id, 'summary' AS sheet_role,
        coalesce(max(sheet_no) FILTER (sheet = 'Summary'), 1) AS sheet_no
    FROM scan_threat_reports GROUP BY report_id
    UNION ALL
    SELECT report_id, 'details', coalesce(max(sheet_no) FILTER (sheet = 'Details'), 2)
    FROM scan_threat_reports GROUP BY report_id
), graded AS (
    SELECT *, [lower(coalesce(cell, '')) FOR cell IN cells] AS headers,
        list_filter(headers, lambda h: h <> '') AS filled,
        CASE WHEN headers[1] IN ('host', 'computer', 'virtual administration server')
                OR list_has_any(headers, ['device', 'account']) THEN 1
            WHEN len(filled) >= 3 AND NOT regexp_matches(filled[1], 'kaspersky|report|period')
                THEN 2
            ELSE 3 END AS grade
    FROM chosen JOIN scan_threat_reports USING (report_id, sheet_no)
)
SELECT report_id, sheet_role, sheet_no, row_no AS header_row_no,
    ['keyword', 'shape', 'first_row'][grade] AS found_by, headers
FROM graded
QUALIFY row_number() OVER (PARTITION BY report_id, sheet_role ORDER BY grade, row_no) = 1
