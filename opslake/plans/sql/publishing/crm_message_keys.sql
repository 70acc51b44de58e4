-- What publish_crm_roles returns, except for the text of the messages.
-- uses: api_records
SELECT page_id, record_no, 'dynamics.roles.raw' AS topic, r ->> 'roleid' AS msg_key
FROM api_records WHERE kind = 'roles'
UNION ALL
SELECT page_id, record_no, 'dynamics.userroles.raw',
    (r ->> 'systemuserid') || ':' || (r ->> 'roleid')
FROM api_records WHERE kind = 'systemuserroles'
