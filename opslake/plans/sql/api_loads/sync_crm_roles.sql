-- uses: api_records
SELECT lower(r ->> 'roleid') AS role_id, r ->> 'name' AS role_name,
    lower(r ->> '_businessunitid_value') AS business_unit,
    try_cast(r ->> 'ismanaged' AS BOOLEAN) AS is_managed,
    try_cast(coalesce(r ->> '$.iscustomizable.Value', r ->> 'iscustomizable') AS BOOLEAN)
        AS is_customizable,
    lower(r ->> '_parentroleid_value') AS parent_role_id,
    false AS is_inherited, NULL::TIMESTAMP AS created_on
FROM api_records WHERE kind = 'roles' AND role_id <> '' AND role_name <> ''
QUALIFY row_number() OVER (PARTITION BY role_id ORDER BY page_id DESC, record_no DESC) = 1
