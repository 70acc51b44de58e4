-- uses: message_history
SELECT topic, lower(newest ->> 'role_id') AS role_id, lower(newest ->> 'user_id') AS user_id,
    newest ->> if(topic = 'dynamics.roles.raw', 'name', 'role_name') AS role_name,
    newest ->> 'business_unit' AS business_unit,
    try_cast(newest ->> 'ingested_at' AS TIMESTAMPTZ)::TIMESTAMP AS ingested_at
FROM message_history WHERE topic LIKE 'dynamics.%'
