-- uses: sync_crm_roles, sync_role_assignments, address_owners
SELECT department, r.role_name, count(DISTINCT user_id) AS user_count
FROM sync_role_assignments JOIN sync_crm_roles r USING (role_id)
JOIN address_owners ON address = lower(user_upn) GROUP BY ALL
