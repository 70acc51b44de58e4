-- uses: sync_directory_users, sync_directory_computers, sync_directory_groups, sync_directory_ous
-- uses: sync_crm_roles, sync_role_assignments, sync_license_skus, sync_user_licenses, sync_tickets
-- uses: sync_problems, sync_hosts, load_asset_register, load_other_assets, load_threat_summary
-- uses: load_threat_events
SELECT 'ad_users' AS table_name, count(*) AS row_count FROM sync_directory_users
UNION ALL SELECT 'ad_computers', count(*) FROM sync_directory_computers
UNION ALL SELECT 'ad_groups', count(*) FROM sync_directory_groups
UNION ALL SELECT 'ad_ous', count(*) FROM sync_directory_ous
UNION ALL SELECT 'dynamics_roles', count(*) FROM sync_crm_roles
UNION ALL SELECT 'dynamics_user_roles', count(*) FROM sync_role_assignments
UNION ALL SELECT 'ms365_license_skus', count(*) FROM sync_license_skus
UNION ALL SELECT 'ms365_user_licenses', count(*) FROM sync_user_licenses
UNION ALL SELECT 'sdp_tickets', count(*) FROM sync_tickets
UNION ALL SELECT 'zabbix_problems', count(*) FROM sync_problems
UNION ALL SELECT 'zabbix_hosts', count(*) FROM sync_hosts
UNION ALL SELECT 'assets_laptops', count(*) FROM load_asset_register
UNION ALL SELECT 'assets_other', count(*) FROM load_other_assets
UNION ALL SELECT 'kaspersky_devices', count(*) FROM endpoint_devices
UNION ALL SELECT 'kaspersky_threat_summary', count(*) FROM load_threat_summary
UNION ALL SELECT 'kaspersky_threat_events', count(*) FROM load_threat_events
