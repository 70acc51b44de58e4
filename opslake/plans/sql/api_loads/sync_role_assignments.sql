-- uses: api_records
SELECT lower(r ->> 'systemuserid') AS user_id, lower(r ->> 'roleid') AS role_id,
    r ->> 'user_upn' AS user_upn, r ->> 'user_name' AS user_name, r ->> 'full_name' AS full_name,
    r ->> 'role_name' AS role_name, r ->> 'business_unit' AS business_unit,
    try_cast(r ->> 'assigned_on' AS TIMESTAMPTZ)::TIMESTAMP AS assigned_on
FROM api_records WHERE kind = 'systemuserroles' AND user_id <> '' AND role_id <> ''
QUALIFY row_number() OVER (PARTITION BY user_id, role_id ORDER BY page_id DESC, record_no DESC) = 1
