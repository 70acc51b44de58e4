-- uses: sync_crm_roles, sync_role_assignments
SELECT r.role_name, r.business_unit, count(DISTINCT user_id) AS user_count, is_inherited
FROM sync_crm_roles r LEFT JOIN sync_role_assignments USING (role_id) GROUP BY ALL
