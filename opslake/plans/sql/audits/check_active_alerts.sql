-- uses: active_problems
SELECT problem_id, host_id, host_name, problem_name, severity,
    age_seconds / 60 AS duration_minutes, acknowledged
FROM active_problems WHERE severity IN ('High', 'Disaster')
