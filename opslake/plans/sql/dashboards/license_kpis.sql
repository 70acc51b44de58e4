-- uses: sync_license_skus, employee_master
SELECT coalesce(sum(enabled_units), 0)::BIGINT AS purchased,
    coalesce(sum(consumed_units), 0)::BIGINT AS consumed,
    coalesce(sum(available_units), 0)::BIGINT AS available,
    if(purchased = 0, 0, 100 * consumed / purchased) AS utilization_pct,
    if(purchased = 0, 0, 100 * available / purchased) AS waste_pct,
    (SELECT count(*) FROM employee_master WHERE license_count = 0 AND entra_enabled)
        AS unlicensed_active_users,
    (SELECT count(*) FROM (SELECT email FROM sync_user_licenses GROUP BY 1 HAVING count(*) > 1))
        AS multi_licensed_users
FROM sync_license_skus
