-- uses: address_owners, sync_tickets, sync_role_assignments
WITH facts(kind, address) AS (
    SELECT 'license', email FROM sync_user_licenses WHERE sku_id IS NOT NULL
    UNION ALL SELECT 'ticket', requester_email FROM sync_tickets
    UNION ALL SELECT 'open', requester_email FROM sync_tickets WHERE status ILIKE 'Open'
    UNION ALL SELECT 'met', requester_email FROM sync_tickets WHERE sla_violated IS NOT TRUE
    UNION ALL SELECT 'role', user_upn FROM sync_role_assignments
    UNION ALL SELECT 'laptop', assigned_email FROM load_asset_register
), placed AS (
    SELECT department, kind FROM facts f JOIN address_owners o ON o.address = lower(f.address)
    UNION ALL SELECT department, if(ad_enabled, 'head', NULL) FROM employee_master
)
SELECT department, count(*) FILTER (kind = 'head') AS headcount,
    count(*) FILTER (kind = 'license') AS licenses, count(*) FILTER (kind = 'ticket') AS tickets,
    count(*) FILTER (kind = 'open') AS open_tickets,
    if(tickets = 0, 0, 100 * count(*) FILTER (kind = 'met') / tickets) AS sla_compliance_pct,
    count(*) FILTER (kind = 'role') AS role_assignments,
    count(*) FILTER (kind = 'laptop') AS laptops
FROM placed GROUP BY department
