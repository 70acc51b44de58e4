-- uses: sync_directory_users, sync_user_licenses
SELECT sam_account, u.display_name AS ad_display_name, u.email AS ad_email, enabled AS ad_enabled,
    ou, u.department, l.upn AS entra_upn, l.display_name AS entra_display_name,
    account_enabled AS entra_enabled,
    CASE WHEN user_id IS NULL THEN 'AD-only — missing in Entra'
        WHEN NOT enabled THEN 'Disabled in AD'
        WHEN NOT account_enabled THEN 'Disabled in Entra' ELSE 'Synced' END AS sync_status
FROM sync_directory_users u
LEFT JOIN sync_user_licenses l ON l.email = lower(coalesce(u.email, u.upn))
WHERE NOT is_service_account
