-- uses: sync_crm_roles, sync_role_assignments
SELECT role_id, role_name, business_unit, created_on FROM sync_crm_roles
WHERE role_id NOT IN (SELECT role_id FROM sync_role_assignments)
