-- uses: sync_directory_users
SELECT sam_account, display_name, upn, department, enabled, last_logon,
    CASE WHEN coalesce(email, '') = '' THEN 'No email'
        WHEN coalesce(manager_dn, '') = '' THEN 'No manager'
        WHEN is_service_account THEN 'Flagged as service account' END AS reason
FROM sync_directory_users WHERE reason IS NOT NULL
