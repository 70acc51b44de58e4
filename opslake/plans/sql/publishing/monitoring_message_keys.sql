-- What publish_monitoring returns, except for the text of the messages.
-- uses: flat_polls, host_history
WITH latest AS (
    SELECT * FROM flat_polls
    QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY fetched_at DESC) = 1
), recent AS (
    SELECT * FROM latest WHERE clock >= TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 7 DAY
    ORDER BY problem_id DESC LIMIT 5000
)
SELECT 'zabbix.problems.raw' AS topic, problem_id::VARCHAR AS msg_key, host_name, status FROM recent
UNION ALL
SELECT 'zabbix.hosts.raw', host_id, newest ->> 'name',
    if((newest ->> 'status') = '0', 'Monitored', 'Unmonitored')
FROM host_history
