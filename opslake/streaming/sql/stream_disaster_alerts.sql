-- uses: checked_messages
SELECT id::BIGINT AS problem_id, m ->> 'host_name' AS host_name,
    m ->> 'problem_name' AS problem_name,
    try_cast(m ->> 'clock' AS TIMESTAMPTZ)::TIMESTAMP AS started_at, published_at
FROM checked_messages
WHERE topic = 'zabbix.problems.raw' AND reason IS NULL
    AND (m ->> 'severity_level') = '5' AND (m ->> 'status') = 'PROBLEM'
QUALIFY row_number() OVER (PARTITION BY problem_id ORDER BY msg_offset, partition_no) = 1
