-- uses: sync_problems, sync_hosts
WITH alerts AS (
    SELECT count(*) AS active_alerts, count(*) FILTER (severity_level = 5) AS disaster_alerts,
        count(*) FILTER (severity_level = 4) AS high_alerts,
        count(*) FILTER (NOT acknowledged) AS unacknowledged_alerts,
        sum(date_diff('hour', clock, TIMESTAMP '2024-01-31 12:00:00'))::DOUBLE / count(clock) AS age
    FROM sync_problems WHERE status = 'PROBLEM'
), hosts AS (
    SELECT count(*) FILTER (available = 'Available') AS hosts_available,
        count(*) FILTER (available = 'Unavailable') AS hosts_unavailable,
        if(count(*) = 0, 0, 100 * hosts_available / count(*)) AS host_availability_pct
    FROM sync_hosts
)
SELECT * EXCLUDE (age), age AS avg_alert_age_hours FROM alerts POSITIONAL JOIN hosts
