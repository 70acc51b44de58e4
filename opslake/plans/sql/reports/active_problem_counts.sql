-- uses: sync_problems
SELECT severity, severity_level, host_group, count(*) AS problem_count,
    count(*) FILTER (acknowledged) AS acknowledged_count,
    count(*) FILTER (NOT acknowledged) AS unacknowledged_count
FROM sync_problems WHERE status = 'PROBLEM' GROUP BY ALL
