-- uses: sync_problems, sync_hosts, sync_license_skus, identity_sync_status, employee_master
-- uses: orphan_roles
WITH hosts AS (
    SELECT host_group AS v, count(*) FILTER (available = 'Available') AS hosts_available,
        count(*) FILTER (available = 'Unavailable') AS hosts_unavailable,
        100 * hosts_available / count(*) AS host_availability_pct,
        list(DISTINCT lower(hostname)) AS names
    FROM sync_hosts GROUP BY 1
), by_host_group AS (
    SELECT v, hosts_available, hosts_unavailable, host_availability_pct,
        count(problem_id) AS active_alerts, count(*) FILTER (severity_level = 5) AS disaster_alerts,
        count(*) FILTER (severity_level = 4) AS high_alerts,
        count(*) FILTER (NOT acknowledged) AS unacknowledged_alerts,
        avg(date_diff('hour', clock, TIMESTAMP '2024-01-31 12:00:00')) AS avg_alert_age_hours
    FROM hosts
    LEFT JOIN sync_problems ON status = 'PROBLEM' AND list_contains(names, lower(host_technical))
    GROUP BY ALL
), by_product AS (
    SELECT friendly_name AS v, sum(enabled_units) AS purchased, sum(consumed_units) AS consumed,
        sum(available_units) AS available,
        if(purchased = 0, 0, 100 * consumed / purchased) AS utilization_pct,
        if(purchased = 0, 0, 100 * available / purchased) AS waste_pct
    FROM sync_license_skus GROUP BY 1
), by_employee_department AS (
    SELECT department AS v,
        count(*) FILTER (license_count = 0 AND entra_enabled) AS unlicensed_active_users,
        count(DISTINCT several.email) AS multi_licensed_users
    FROM employee_master
    LEFT JOIN (SELECT email FROM sync_user_licenses GROUP BY 1 HAVING count(*) > 1) several
        ON several.email = canonical_email
    GROUP BY 1
), by_account_department AS (
    SELECT department AS v, count(*) FILTER (enabled AND NOT is_service_account) AS active_employees,
        count(*) FILTER (is_service_account) AS service_accounts,
        count(*) FILTER (NOT enabled) AS disabled_accounts,
        count(*) FILTER (enabled AND NOT is_service_account
            AND (last_logon >= DATE '2024-01-31' - 90) IS NOT TRUE) AS stale_accounts,
        count(*) FILTER (pwd_no_expire AND NOT is_service_account) AS pwd_never_expires,
        (SELECT count(*) FROM identity_sync_status s
            WHERE sync_status <> 'Synced' AND s.department IS NOT DISTINCT FROM u.department)
            AS identity_gaps,
        count(*) FILTER (sam_account IN (SELECT sam_account FROM employee_master
            WHERE laptop_asset_tag IS NULL AND entra_enabled IS NOT FALSE)) AS users_without_laptop
    FROM sync_directory_users u GROUP BY department
), by_business_unit AS (
    SELECT business_unit AS v,
        count(*) FILTER (role_id IN (SELECT role_id FROM orphan_roles)) AS orphan_role_count,
        (SELECT count(*) FROM (
            SELECT user_id FROM sync_role_assignments JOIN sync_crm_roles own USING (role_id)
            WHERE own.business_unit IS NOT DISTINCT FROM r.business_unit
            GROUP BY 1 HAVING count(*) > 5)) AS over_privileged_users
    FROM sync_crm_roles r GROUP BY business_unit
)
SELECT 'host_group' AS dimension, v AS dimension_value, measure, measure_value
FROM (SELECT v, COLUMNS(* EXCLUDE (v))::DOUBLE FROM by_host_group)
UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (v))))
UNION ALL
SELECT 'product' AS dimension, v AS dimension_value, measure, measure_value
FROM (SELECT v, COLUMNS(* EXCLUDE (v))::DOUBLE FROM by_product)
UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (v))))
UNION ALL
SELECT 'employee_department' AS dimension, v AS dimension_value, measure, measure_value
FROM (SELECT v, COLUMNS(* EXCLUDE (v))::DOUBLE FROM by_employee_department)
UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (v))))
UNION ALL
SELECT 'account_department' AS dimension, v AS dimension_value, measure, measure_value
FROM (SELECT v, COLUMNS(* EXCLUDE (v))::DOUBLE FROM by_account_department)
UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (v))))
UNION ALL
SELECT 'business_unit' AS dimension, v AS dimension_value, measure, measure_value
FROM (SELECT v, COLUMNS(* EXCLUDE (v))::DOUBLE FROM by_business_unit)
UNPIVOT INCLUDE NULLS (measure_value FOR measure IN (COLUMNS(* EXCLUDE (v))))
