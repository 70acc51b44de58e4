-- uses: check_license_gap, identity_gap, users_no_laptop, check_shadow_devices
-- uses: check_stale_tickets, check_active_alerts, suspect_accounts
SELECT *, if(finding_count = 0, 'clean', 'findings') AS status FROM (
    SELECT 'license_gap' AS check_name, count(*) AS finding_count FROM check_license_gap
    UNION ALL SELECT 'ad_entra_gap', count(*) FROM identity_gap
    UNION ALL SELECT 'no_laptop', count(*) FROM users_no_laptop
    UNION ALL SELECT 'shadow_devices', count(*) FROM check_shadow_devices
    UNION ALL SELECT 'stale_tickets', count(*) FROM check_stale_tickets
    UNION ALL SELECT 'active_alerts', count(*) FROM check_active_alerts
    UNION ALL SELECT 'service_accounts', count(*) FROM suspect_accounts
)
