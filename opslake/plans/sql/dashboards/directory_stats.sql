-- uses: sync_directory_users, sync_directory_computers
SELECT count(*) AS users, count(*) FILTER (is_service_account) AS service_accounts,
    count(*) FILTER (NOT enabled) AS disabled_users,
    (SELECT count(*) FROM sync_directory_computers) AS computers,
    (SELECT count(*) FROM sync_directory_computers WHERE enabled) AS enabled_computers
FROM sync_directory_users
