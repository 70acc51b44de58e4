-- uses: message_history, sync_tickets
WITH changed AS (
    SELECT try_cast(entity AS BIGINT) AS ticket_id, oldest, newest
    FROM message_history WHERE topic = 'sdp.tickets.raw'
)
SELECT ticket_id, subject, status, priority, category, support_group, technician, requester_email,
    created_time, resolved_time, closed_time, is_overdue, sla_violated
FROM sync_tickets ANTI JOIN changed USING (ticket_id)
UNION ALL
SELECT c.ticket_id, newest ->> 'subject', newest ->> 'status', newest ->> 'priority',
    newest ->> 'category', newest ->> 'group', newest ->> 'technician',
    newest ->> 'requester_email',
    if(t.ticket_id IS NULL, try_cast(oldest ->> 'created_time' AS TIMESTAMPTZ)::TIMESTAMP,
        t.created_time),
    try_cast(newest ->> 'resolved_time' AS TIMESTAMPTZ)::TIMESTAMP,
    try_cast(newest ->> 'closed_time' AS TIMESTAMPTZ)::TIMESTAMP,
    json_exists(newest, 'is_overdue') AND try_cast(newest ->> 'is_overdue' AS BOOLEAN),
    json_exists(newest, 'sla_violated') AND try_cast(newest ->> 'sla_violated' AS BOOLEAN)
FROM changed c LEFT JOIN sync_tickets t ON t.ticket_id = c.ticket_id
