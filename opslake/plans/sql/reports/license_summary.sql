-- uses: sync_license_skus, sync_user_licenses
SELECT sku_id, s.friendly_name, sku_part_number, consumed_units, enabled_units, available_units,
    utilization_pct, suspended_units, capability_status,
    count(DISTINCT user_id) AS assigned_users, count(DISTINCT department) AS departments_using
FROM sync_license_skus s LEFT JOIN sync_user_licenses USING (sku_id) GROUP BY ALL
