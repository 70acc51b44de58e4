-- uses: flat_polls
WITH history AS (
    SELECT first(p ORDER BY fetched_at) AS f, last(p ORDER BY fetched_at) AS l
    FROM flat_polls p GROUP BY problem_id
)
SELECT f.problem_id, f.trigger_id, f.host_name, f.host_technical, f.host_group, f.severity,
    f.severity_level, f.problem_name, l.status, l.acknowledged, f.suppressed, f.clock,
    l.recovered_at, l.duration_seconds, f.tags, f.ack_count
FROM history
