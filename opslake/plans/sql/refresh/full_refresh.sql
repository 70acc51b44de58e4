-- uses: employee_master, sync_tickets, sync_hosts, identity_gap, orphan_roles
SELECT 'ad_users' AS table_name, count(*) AS row_count FROM sync_directory_users
UNION ALL SELECT 'assets_laptops', count(*) FROM load_asset_register
UNION ALL SELECT 'sdp_tickets', count(*) FROM sync_tickets
UNION ALL SELECT 'dynamics_roles', count(*) FROM sync_crm_roles
UNION ALL SELECT 'zabbix_hosts', count(*) FROM sync_hosts
UNION ALL SELECT 'vw_employee_master', count(*) FROM employee_master
UNION ALL SELECT 'vw_ad_entra_gap', count(*) FROM identity_gap
UNION ALL SELECT 'vw_orphan_roles', count(*) FROM orphan_roles
