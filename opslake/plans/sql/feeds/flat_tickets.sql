-- Every ticket record, flattened.
-- uses: api_records
WITH decoded AS (
    SELECT page_id, record_no, r,
        list_transform(
            json_extract(r, ['status', 'priority', 'urgency', 'impact', 'category', 'subcategory',
                'group', 'technician', 'requester', 'site', 'department', 'mode']),
            lambda o: CASE WHEN json_type(o) = 'OBJECT'
                THEN coalesce(nullif(o ->> 'name', ''), nullif(o ->> 'display_value', ''),
                    nullif(o ->> 'id', ''))
                ELSE o ->> '$' END
        ) AS l,
        list_transform(
            json_extract(r, ['created_time', 'due_by_time', 'resolved_time', 'closed_time',
                'first_response_due_by_time']),
            lambda o: CASE WHEN regexp_full_match(o ->> 'value', '-?\d+')
                AND try_cast(o ->> 'value' AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms(try_cast(o ->> 'value' AS BIGINT)) END
        ) AS t
    FROM api_records WHERE kind = 'tickets'
)
SELECT page_id, record_no, r ->> 'id' AS id_text,
    CASE WHEN regexp_full_match(id_text, '[+-]?\d+') THEN try_cast(id_text AS BIGINT) END
        AS ticket_id,
    r ->> 'subject' AS subject, l[1] AS status, l[2] AS priority, l[3] AS urgency, l[4] AS impact,
    l[5] AS category, l[6] AS subcategory, l[7] AS support_group, l[8] AS technician,
    l[9] AS requester, r ->> '$.requester.email_id' AS requester_email, l[10] AS site,
    l[11] AS department, l[12] AS mode, t[1] AS created_time, t[2] AS due_by_time,
    t[3] AS resolved_time, t[4] AS closed_time, t[5] AS first_response_time,
    json_exists(r, 'is_overdue') AND try_cast(r ->> 'is_overdue' AS BOOLEAN) AS is_overdue,
    json_exists(r, 'is_first_response_overdue')
        AND try_cast(r ->> 'is_first_response_overdue' AS BOOLEAN) AS is_first_response_overdue,
    is_overdue AS sla_violated
FROM decoded
