-- uses: active_problems, users_no_laptop, identity_gap, suspect_accounts, role_user_counts
-- uses: orphan_roles
SELECT 'vw_employee_master' AS view_name, count(*) AS row_count FROM employee_master
UNION ALL SELECT 'vw_zabbix_active_problems', count(*) FROM active_problems
UNION ALL SELECT 'vw_users_no_laptop', count(*) FROM users_no_laptop
UNION ALL SELECT 'vw_ad_entra_gap', count(*) FROM identity_gap
UNION ALL SELECT 'vw_service_accounts', count(*) FROM suspect_accounts
UNION ALL SELECT 'vw_role_user_counts', count(*) FROM role_user_counts
UNION ALL SELECT 'vw_orphan_roles', count(*) FROM orphan_roles
