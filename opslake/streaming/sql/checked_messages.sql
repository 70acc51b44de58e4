-- The distinct messages of the consumed topics, each with its JSON and any reason to refuse it.
WITH parsed AS (
    SELECT DISTINCT topic, partition_no, msg_offset, msg_value, required,
        make_timestamp(epoch_us(published_at)) AS published_at,
        try_cast(try(decode(msg_value)) AS JSON) AS m
    FROM topic_messages JOIN (VALUES
        ('ad.users.raw', ['sam_account']), ('ad.computers.raw', ['computer_name']),
        ('ad.groups.raw', ['group_name']), ('ad.ous.raw', ['distinguished_name']),
        ('dynamics.roles.raw', ['role_id', 'name']),
        ('dynamics.userroles.raw', ['user_id', 'role_id']), ('sdp.tickets.raw', ['ticket_id']),
        ('zabbix.problems.raw', ['problem_id']), ('zabbix.hosts.raw', ['host_id'])
    ) topics(topic, required) USING (topic)
)
SELECT *, m ->> required[1] AS id,
    CASE WHEN json_type(m) IS DISTINCT FROM 'OBJECT' THEN 'unparsable'
        WHEN list_contains([coalesce(m ->> f, '') FOR f IN required], '') THEN 'missing_field'
        WHEN required[1] IN ('ticket_id', 'problem_id')
            AND try_cast(regexp_extract(id, '^[+-]?\d+$') AS BIGINT) IS NULL THEN 'bad_id'
    END AS reason
FROM parsed
