-- uses: threat_table_rows
WITH records AS (
    SELECT report_id, row_no, col,
        cells[coalesce(col['account'], col['device'], col['host'], 1)] AS account,
        list_transform(
            [coalesce(col['dangerous'], 2), col['devices infected'], col['groups'], col['threats']],
            lambda i: coalesce(try_cast(regexp_extract(cells[i], '^[+-]?\d+$') AS INTEGER), 0)
        ) AS counts,
        list_transform([col['first'], col['last']], lambda i: try_strptime(cells[i],
            ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S'])) AS times
    FROM threat_table_rows WHERE sheet_role = 'summary'
)
SELECT account, lower(regexp_replace(account, '^[^\\]*\\', '')) AS username,
    counts[1] AS dangerous_objects,
    if(col['devices infected'] IS NULL, 1, counts[2]) AS devices_infected,
    counts[3] AS groups_infected, counts[4] AS threats_detected,
    times[1] AS first_blocked_at, times[2] AS last_blocked_at
FROM records WHERE account IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account ORDER BY report_id DESC, row_no DESC) = 1
