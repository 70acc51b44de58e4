-- uses: employee_master, sync_license_skus, sync_crm_roles, sync_role_assignments, sync_tickets
-- uses: sync_directory_computers, sync_hosts, sync_problems
WITH people AS (SELECT canonical_email FROM employee_master WHERE department ILIKE 'Engineering'),
    skus AS (SELECT lower(sku_id) FROM sync_license_skus WHERE capability_status ILIKE 'Enabled'),
    roles AS (SELECT role_id FROM sync_crm_roles WHERE is_managed),
    computers AS (SELECT lower(computer_name) FROM sync_directory_computers WHERE enabled),
    hosts AS (SELECT lower(hostname) FROM sync_hosts WHERE status = 'Monitored')
SELECT 'licenses' AS fact_table, count(*) AS total_rows,
    count(*) FILTER (email IN (FROM people) AND lower(sku_id) IN (FROM skus)) AS visible_rows
FROM sync_user_licenses
UNION ALL
SELECT 'tickets', count(*), count(*) FILTER (lower(requester_email) IN (FROM people))
FROM sync_tickets
UNION ALL
SELECT 'assignments', count(*),
    count(*) FILTER (lower(user_upn) IN (FROM people) AND role_id IN (FROM roles))
FROM sync_role_assignments
UNION ALL
SELECT 'laptops', count(*), count(*) FILTER (
    lower(assigned_email) IN (FROM people) AND lower(asset_tag) IN (FROM computers))
FROM load_asset_register
UNION ALL
SELECT 'users', count(*), count(*) FILTER (email IN (FROM people)) FROM sync_directory_users
UNION ALL
SELECT 'devices', count(*), count(*) FILTER (lower(device_name) IN (FROM computers))
FROM endpoint_devices
UNION ALL
SELECT 'problems', count(*), count(*) FILTER (lower(host_technical) IN (FROM hosts))
FROM sync_problems
