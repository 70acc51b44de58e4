-- uses: message_history
SELECT topic, entity AS entity_key, oldest ->> 'distinguished_name' AS distinguished_name,
    if(topic = 'ad.ous.raw', newest, oldest) ->> 'description' AS description,
    oldest ->> 'ou' AS ou, newest ->> 'department' AS department, newest ->> 'title' AS title,
    newest ->> 'os' AS os, newest ->> 'group_type' AS group_type,
    try_cast(newest ->> 'member_count' AS INTEGER) AS member_count,
    try_cast(newest ->> 'enabled' AS BOOLEAN) AS enabled,
    try_cast(newest ->> 'last_logon' AS TIMESTAMPTZ)::TIMESTAMP AS last_logon
FROM message_history WHERE topic LIKE 'ad.%'
