-- uses: employee_master, sync_role_assignments
WITH reasons AS (
    SELECT sam_account, 'no_laptop' AS reason FROM employee_master
    WHERE laptop_asset_tag IS NULL AND entra_enabled IS NOT FALSE
    UNION
    SELECT sam_account, 'over_privileged' FROM sync_directory_users
    WHERE lower(coalesce(email, upn)) IN (
        SELECT lower(user_upn) FROM sync_role_assignments
        QUALIFY count(*) OVER (PARTITION BY user_id) > 5)
    UNION
    SELECT sam_account, 'service' FROM sync_directory_users WHERE is_service_account
    UNION
    SELECT sam_account, 'stale' FROM sync_directory_users
    WHERE enabled AND NOT is_service_account AND (last_logon >= DATE '2024-01-31' - 90) IS NOT TRUE
)
SELECT sam_account, display_name, department, enabled, list(reason ORDER BY reason) AS reasons
FROM sync_directory_users JOIN reasons USING (sam_account) GROUP BY ALL
