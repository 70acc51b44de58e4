-- uses: sync_problems, sync_hosts
SELECT problem_id, host_id, host_name, h.host_group, ip_address, severity, severity_level,
    problem_name, acknowledged, suppressed, clock AS started_at,
    date_diff('second', clock, TIMESTAMP '2024-01-31 12:00:00') AS age_seconds,
    (sign(age_seconds) * ((abs(age_seconds) + 180) // 360) * 0.1)::DECIMAL(12, 1) AS age_hours
FROM sync_problems p
LEFT JOIN sync_hosts h ON hostname = if(host_technical = '', host_name, host_technical)
WHERE p.status = 'PROBLEM'
