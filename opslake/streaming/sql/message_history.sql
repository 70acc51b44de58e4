-- The first and last accepted message of each key in each topic.
-- uses: checked_messages
SELECT topic,
    CASE WHEN topic IN ('sdp.tickets.raw', 'zabbix.problems.raw') THEN id::BIGINT::VARCHAR
        WHEN topic LIKE 'dynamics.%' THEN lower(id || ':' || (m ->> 'role_id'))
        ELSE id END AS entity,
    first(m ORDER BY msg_offset, partition_no) AS oldest,
    last(m ORDER BY msg_offset, partition_no) AS newest,
    last(published_at ORDER BY msg_offset, partition_no) AS published_at
FROM checked_messages WHERE reason IS NULL GROUP BY 1, 2
