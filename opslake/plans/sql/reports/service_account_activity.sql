-- uses: sync_directory_users
SELECT sam_account, display_name, description, ou, enabled, last_logon, pwd_last_set, pwd_no_expire,
    CASE WHEN last_logon < TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 90 DAY THEN 'Stale (>90d)'
        WHEN last_logon < TIMESTAMP '2024-01-31 12:00:00' - INTERVAL 30 DAY THEN 'Inactive (>30d)'
        ELSE 'Active' END AS activity_status
FROM sync_directory_users WHERE is_service_account
