-- uses: license_kpis, endpoint_kpis, directory_kpis, asset_kpis, monitoring_kpis, ticket_kpis
WITH rules(measure, measure_value, low, high, lower_is_better) AS (
    SELECT 'utilization_pct', utilization_pct, 85, 95, true FROM license_kpis
    UNION ALL SELECT 'unprotected_devices', unprotected_devices, 1, 5, true FROM endpoint_kpis
    UNION ALL SELECT 'identity_gaps', identity_gaps, 1, 10, true FROM directory_kpis
    UNION ALL SELECT 'stale_accounts', stale_accounts, 1, 20, true FROM directory_kpis
    UNION ALL SELECT 'refresh_urgency_pct', refresh_urgency_pct, 10, 25, true FROM asset_kpis
    UNION ALL SELECT 'coverage_pct', coverage_pct, 85, 95, false FROM endpoint_kpis
    UNION ALL
    SELECT 'host_availability_pct', host_availability_pct, 90, 98, false FROM monitoring_kpis
    UNION ALL SELECT 'sla_compliance_pct', sla_compliance_pct, 80, 90, false FROM ticket_kpis
)
SELECT measure, measure_value,
    CASE WHEN measure_value BETWEEN low AND high THEN 'yellow'
        WHEN (measure_value < low) = lower_is_better THEN 'green' ELSE 'red' END AS status
FROM rules
UNION ALL
SELECT 'disaster_alerts', disaster_alerts, if(disaster_alerts = 0, 'green', 'red')
FROM monitoring_kpis
