-- uses: sync_problems
SELECT host_technical, count(*) AS active_alerts,
    count(*) FILTER (NOT acknowledged) AS unacknowledged_alerts,
    max(severity_level) AS max_severity_level, min(clock) AS oldest_started_at
FROM sync_problems WHERE status = 'PROBLEM' GROUP BY ALL
