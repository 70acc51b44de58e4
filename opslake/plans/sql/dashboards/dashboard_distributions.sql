-- uses: asset_age_risk, load_other_assets, sync_directory_users, sync_tickets, sync_hosts
WITH counts(chart, label, item_count) AS (
    SELECT 'brand', brand, count(*) FROM load_asset_register GROUP BY 2
    UNION ALL
    SELECT 'lifecycle_stage', lifecycle_stage, count(*) FROM load_asset_register GROUP BY 2
    UNION ALL SELECT 'age_band', age_band, laptop_count FROM asset_age_risk
    UNION ALL SELECT 'asset_type', asset_type, count(*) FROM load_other_assets GROUP BY 2
    UNION ALL
    SELECT 'account_status', if(enabled, 'Enabled', 'Disabled'), count(*)
    FROM sync_directory_users GROUP BY 2
    UNION ALL SELECT 'ticket_category', category, count(*) FROM sync_tickets GROUP BY 2
    UNION ALL SELECT 'host_availability', available, count(*) FROM sync_hosts GROUP BY 2
    UNION ALL
    SELECT 'protection_status', protection_status, count(*) FROM endpoint_devices GROUP BY 2
)
SELECT *, 100 * item_count / sum(item_count) OVER (PARTITION BY chart) AS share_pct FROM counts
