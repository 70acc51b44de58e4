-- uses: sync_crm_roles, sync_role_assignments
WITH RECURSIVE lineage AS (
    SELECT role_id, role_id AS root_role_id, 0 AS depth FROM sync_crm_roles r
    WHERE NOT EXISTS (FROM sync_crm_roles p WHERE p.role_id = r.parent_role_id)
    UNION ALL
    SELECT r.role_id, root_role_id, depth + 1
    FROM lineage l JOIN sync_crm_roles r ON r.parent_role_id = l.role_id
), families AS (
    SELECT root_role_id, count(DISTINCT user_id) AS family_users
    FROM lineage LEFT JOIN sync_role_assignments USING (role_id) GROUP BY ALL
)
SELECT role_id, role_name, root_role_id, depth, family_users
FROM sync_crm_roles LEFT JOIN lineage USING (role_id) LEFT JOIN families USING (root_role_id)
