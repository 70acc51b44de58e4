-- uses: message_history
SELECT topic, entity AS entity_id, oldest ->> 'host_name' AS host_name,
    oldest ->> 'host_group' AS host_group, newest ->> 'status' AS status,
    oldest ->> 'object_id' AS trigger_id,
    try_cast(oldest ->> 'severity_level' AS INTEGER) AS severity_level,
    try_cast(oldest ->> 'clock' AS TIMESTAMPTZ)::TIMESTAMP AS clock,
    try_cast(newest ->> 'acknowledged' AS BOOLEAN) AS acknowledged,
    try_cast(newest ->> 'recovered_at' AS TIMESTAMPTZ)::TIMESTAMP AS recovered_at,
    try_cast(newest ->> 'duration_seconds' AS BIGINT) AS duration_seconds
FROM message_history WHERE topic = 'zabbix.problems.raw'
UNION ALL BY NAME
SELECT topic, entity AS entity_id, oldest ->> 'hostname' AS host_name,
    oldest ->> 'host_group' AS host_group, newest ->> 'status' AS status,
    newest ->> 'available' AS available, published_at AS last_seen_at
FROM message_history WHERE topic = 'zabbix.hosts.raw'
