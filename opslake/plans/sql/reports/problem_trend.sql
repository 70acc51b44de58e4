-- uses: sync_problems
SELECT clock::DATE AS alert_date, severity, count(*) AS problem_count,
    sum(duration_seconds)::DOUBLE / count(duration_seconds) / 3600 AS avg_duration_hours
FROM sync_problems WHERE clock >= TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 30 DAY GROUP BY ALL
