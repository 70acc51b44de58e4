-- uses: license_kpis, endpoint_kpis, directory_kpis, asset_kpis, monitoring_kpis, ticket_kpis
SELECT active_employees,
    (SELECT open_tickets FROM ticket_kpis) AS open_tickets,
    (SELECT unprotected_devices FROM endpoint_kpis) AS unprotected_devices,
    (SELECT active_alerts FROM monitoring_kpis) AS active_alerts,
    (SELECT utilization_pct FROM license_kpis) AS license_utilization_pct,
    (SELECT delivered FROM asset_kpis) AS laptops_delivered,
    identity_gaps
FROM directory_kpis
