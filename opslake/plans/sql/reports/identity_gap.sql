-- uses: sync_directory_users, sync_user_licenses
SELECT display_name, coalesce(email, upn) AS email, department, 'In AD, not in Entra' AS gap_type
FROM sync_directory_users u
WHERE enabled AND NOT is_service_account AND NOT EXISTS (
    FROM sync_user_licenses l WHERE l.email = lower(coalesce(u.email, u.upn)))
UNION ALL
SELECT display_name, email, department, 'In Entra, not in AD' FROM sync_user_licenses l
WHERE account_enabled AND NOT EXISTS (
    FROM sync_directory_users u WHERE l.email = lower(coalesce(u.email, u.upn)))
