-- Every poll of a monitoring problem, flattened with its trigger.
-- uses: last_triggers
WITH polls AS (
    SELECT *, list_transform([clock, r_clock], lambda s: CASE
        WHEN regexp_full_match(s, '\d+') AND try_cast(s AS BIGINT) BETWEEN 1 AND 253402300799
        THEN s::BIGINT END) AS seconds
    FROM monitor_problems
)
SELECT fetched_at, eventid AS problem_id, objectid AS trigger_id,
    coalesce(r ->> '$.hosts[0].name', '') AS host_name,
    coalesce(r ->> '$.hosts[0].host', '') AS host_technical,
    coalesce(r ->> '$.groups[0].name', '') AS host_group,
    coalesce(try_cast(p.severity AS INTEGER), 0) AS severity_level,
    CASE severity_level WHEN 0 THEN 'Not classified' WHEN 1 THEN 'Information'
        WHEN 2 THEN 'Warning' WHEN 3 THEN 'Average' WHEN 4 THEN 'High' WHEN 5 THEN 'Disaster'
        ELSE 'Unknown' END AS severity,
    coalesce(r ->> 'description', name) AS problem_name,
    if(r_eventid NOT IN ('', '0'), 'RESOLVED', 'PROBLEM') AS status,
    (acknowledged = '1') IS TRUE AS acknowledged, (suppressed = '1') IS TRUE AS suppressed,
    epoch_ms(seconds[1] * 1000) AS clock, epoch_ms(seconds[2] * 1000) AS recovered_at,
    seconds[2] - seconds[1] AS duration_seconds,
    coalesce(tags, []) AS tags, coalesce(len(acknowledges), 0)::INTEGER AS ack_count,
    name AS own_name, p.clock AS clock_text, r ->> '$.hosts[#-1].host' AS last_host
FROM polls p LEFT JOIN last_triggers ON triggerid = objectid
