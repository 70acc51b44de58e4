-- uses: identity_sync_status, users_no_laptop
SELECT count(*) FILTER (enabled AND NOT is_service_account) AS active_employees,
    count(*) FILTER (is_service_account) AS service_accounts,
    count(*) FILTER (NOT enabled) AS disabled_accounts,
    count(*) FILTER (enabled AND NOT is_service_account
        AND (last_logon >= DATE '2024-01-31' - 90) IS NOT TRUE) AS stale_accounts,
    count(*) FILTER (pwd_no_expire AND NOT is_service_account) AS pwd_never_expires,
    (SELECT count(*) FROM identity_sync_status WHERE sync_status <> 'Synced') AS identity_gaps,
    (SELECT count(*) FROM users_no_laptop) AS users_without_laptop
FROM sync_directory_users
