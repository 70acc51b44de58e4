-- uses: revoked_licenses, sync_role_assignments, sync_crm_roles, load_asset_register
-- uses: sync_directory_users
WITH holdings AS (
    SELECT 'license' AS holding_type, lower(email) AS address, user_id, sku_id AS item_id,
        friendly_name AS item_name
    FROM sync_user_licenses ANTI JOIN revoked_licenses USING (user_id, sku_id)
    WHERE sku_id IS NOT NULL
    UNION ALL SELECT 'crm_role', lower(user_upn), user_id, role_id, r.role_name
    FROM sync_role_assignments LEFT JOIN sync_crm_roles r USING (role_id)
    UNION ALL SELECT 'laptop', lower(assigned_email), NULL, asset_tag, model FROM load_asset_register
), owners AS (
    SELECT lower(coalesce(email, upn)) AS address, sam_account, last_logon,
        bool_or(enabled) OVER (PARTITION BY lower(coalesce(email, upn))) AS cleared
    FROM sync_directory_users
    QUALIFY row_number() OVER (PARTITION BY lower(coalesce(email, upn)) ORDER BY sam_account) = 1
)
SELECT holdings.*, if(sam_account IS NULL, 'unknown_owner', 'disabled_owner') AS finding,
    sam_account, last_logon
FROM holdings LEFT JOIN owners USING (address) WHERE address <> '' AND cleared IS NOT TRUE
