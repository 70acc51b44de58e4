-- uses: employee_master, sync_role_assignments, sync_tickets, load_threat_events
SELECT sam_account, canonical_email, department, ad_enabled,
    coalesce((SELECT list_sort(list(DISTINCT friendly_name)) FROM sync_user_licenses
        WHERE email = canonical_email AND sku_id IS NOT NULL), []) AS license_names,
    coalesce((SELECT list_sort(list(DISTINCT asset_tag)) FROM load_asset_register
        WHERE lower(assigned_email) = canonical_email AND asset_tag IS NOT NULL), [])
        AS laptop_tags,
    (SELECT count(DISTINCT role_id) FROM sync_role_assignments
        WHERE lower(user_upn) = canonical_email) AS role_count,
    (SELECT count(*) FROM sync_tickets WHERE lower(requester_email) = canonical_email)
        AS ticket_count,
    (SELECT max(created_time) FROM sync_tickets WHERE lower(requester_email) = canonical_email)
        AS last_ticket_at,
    (SELECT count(*) FROM load_threat_events WHERE username = lower(sam_account)) AS detection_count
FROM employee_master
