-- The reporting views in Spark SQL. Days are UTC days, whatever a session's time zone.

CREATE OR REPLACE VIEW $db.vw_employee_master AS
WITH people AS (
    SELECT *, lower(coalesce(email, upn)) AS canonical_email,
        substring_index(lower(display_name), ' ', 1) AS word
    FROM $db.ad_users WHERE NOT is_service_account
), cloud AS (
    -- One aggregate for each column, so that Spark shuffles only those that a query uses.
    SELECT lower(email) AS canonical_email, bigint(size(collect_set(sku_id))) AS skus,
        min_by(upn, struct(user_id, sku_id)) AS entra_upn,
        min_by(display_name, struct(user_id, sku_id)) AS entra_display_name,
        min_by(account_enabled, struct(user_id, sku_id)) AS entra_enabled,
        min_by(department, struct(user_id, sku_id)) AS entra_department,
        min_by(job_title, struct(user_id, sku_id)) AS entra_job_title
    FROM $db.ms365_user_licenses GROUP BY ALL
), holders AS (
    SELECT split(token, '') AS letters, min(asset_tag) AS tag,
        (SELECT collect_set(length(word)) FROM people WHERE word <> '') AS widths
    FROM $db.assets_laptops LATERAL VIEW explode(split(lower(assigned_to), ' ')) AS token
    GROUP BY token
), fragments AS (
    SELECT word, min(tag) AS laptop_asset_tag
    FROM holders
    LATERAL VIEW explode(filter(widths, width -> width <= size(letters))) AS width
    LATERAL VIEW explode(transform(sequence(1, size(letters) - width + 1),
        place -> array_join(slice(letters, place, width), ''))) AS word
    WHERE word <> '' GROUP BY word
)
SELECT sam_account, upn, canonical_email, display_name, first_name, last_name,
    coalesce(department, entra_department) AS department,
    coalesce(title, entra_job_title) AS job_title,
    ou AS ad_ou, enabled AS ad_enabled, locked_out, is_service_account,
    last_logon AS ad_last_logon, pwd_last_set, entra_upn, entra_display_name, entra_enabled,
    coalesce(skus, 0) AS license_count, laptop_asset_tag
FROM people LEFT JOIN cloud USING (canonical_email) LEFT JOIN fragments USING (word);

CREATE OR REPLACE VIEW $db.vw_users_no_laptop AS
SELECT canonical_email, display_name, department, ad_ou, entra_enabled, license_count
FROM $db.vw_employee_master WHERE laptop_asset_tag IS NULL AND entra_enabled IS NOT FALSE;

CREATE OR REPLACE VIEW $db.vw_ad_entra_gap AS
SELECT display_name, coalesce(email, upn) AS email, department, 'In AD, not in Entra' AS gap_type
FROM $db.ad_users u
ANTI JOIN (SELECT DISTINCT lower(email) AS address FROM $db.ms365_user_licenses)
    ON address = lower(coalesce(u.email, u.upn))
WHERE enabled AND NOT is_service_account
UNION ALL
SELECT display_name, email, department, 'In Entra, not in AD'
FROM $db.ms365_user_licenses l
ANTI JOIN (SELECT DISTINCT lower(coalesce(email, upn)) AS address FROM $db.ad_users)
    ON address = lower(l.email)
WHERE account_enabled;

CREATE OR REPLACE VIEW $db.vw_identity_sync_status AS
SELECT sam_account, u.display_name AS ad_display_name, u.email AS ad_email, enabled AS ad_enabled,
    ou, u.department, l.upn AS entra_upn, l.display_name AS entra_display_name,
    account_enabled AS entra_enabled,
    CASE WHEN l.email IS NULL THEN 'AD-only — missing in Entra'
        WHEN NOT enabled THEN 'Disabled in AD'
        WHEN NOT account_enabled THEN 'Disabled in Entra' ELSE 'Synced' END AS sync_status
FROM $db.ad_users u
LEFT JOIN $db.ms365_user_licenses l ON lower(l.email) = lower(coalesce(u.email, u.upn))
WHERE NOT is_service_account;

CREATE OR REPLACE VIEW $db.vw_sdp_open_tickets AS
SELECT category, priority, support_group, technician, count(*) AS open_count,
    count_if(is_overdue) AS overdue_count
FROM $db.sdp_tickets WHERE status NOT IN ('Closed', 'Resolved', 'Cancelled') GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_sdp_daily_volume AS
SELECT date_from_unix_date(int(floor(unix_seconds(created_time) / 86400))) AS ticket_date,
    status, priority, category, count(*) AS ticket_count
FROM $db.sdp_tickets WHERE created_time IS NOT NULL GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_sdp_sla_by_technician AS
SELECT technician, support_group, count(*) AS total_tickets, count_if(violated) AS sla_violated,
    count_if(NOT violated) AS sla_met,
    (100.0 * count_if(NOT violated) / count(*))::DECIMAL(12, 2) AS sla_pct,
    try_divide(sum(micros), 3600000000 * count(micros)::DECIMAL(12, 0))::DECIMAL(12, 2)
        AS avg_resolution_hours
FROM (
    SELECT technician, support_group, sla_violated AS violated,
        (unix_micros(resolved_time) - unix_micros(created_time))::DECIMAL(18, 0) AS micros
    FROM $db.sdp_tickets WHERE technician IS NOT NULL
) GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_service_accounts AS
SELECT * FROM (
    SELECT sam_account, display_name, upn, department, enabled, last_logon,
        CASE WHEN nvl(email, '') = '' THEN 'No email'
            WHEN nvl(manager_dn, '') = '' THEN 'No manager'
            WHEN is_service_account THEN 'Flagged as service account' END AS reason
    FROM $db.ad_users
) WHERE reason IS NOT NULL;

CREATE OR REPLACE VIEW $db.vw_service_account_activity AS
SELECT sam_account, display_name, description, ou, enabled, last_logon, pwd_last_set, pwd_no_expire,
    CASE WHEN last_logon < $days_ago_90 THEN 'Stale (>90d)'
        WHEN last_logon < $days_ago_30 THEN 'Inactive (>30d)'
        ELSE 'Active' END AS activity_status
FROM $db.ad_users WHERE is_service_account;

CREATE OR REPLACE VIEW $db.vw_license_summary AS
SELECT sku_id, friendly_name, sku_part_number, consumed_units, enabled_units, available_units,
    utilization_pct, suspended_units, capability_status, nvl(users, 0) AS assigned_users,
    nvl(departments, 0) AS departments_using
FROM $db.ms365_license_skus LEFT JOIN (
    SELECT sku_id, count(*) AS users, count(DISTINCT department) AS departments
    FROM $db.ms365_user_licenses GROUP BY sku_id
) USING (sku_id);

CREATE OR REPLACE VIEW $db.vw_license_by_department AS
SELECT department, s.friendly_name, count(DISTINCT user_id) AS user_count
FROM $db.ms365_user_licenses JOIN $db.ms365_license_skus s USING (sku_id)
WHERE department <> '' GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_role_user_counts AS
SELECT r.role_name, r.business_unit, count(DISTINCT user_id) AS user_count, is_inherited
FROM $db.dynamics_roles r LEFT JOIN $db.dynamics_user_roles USING (role_id) GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_orphan_roles AS
SELECT role_id, role_name, business_unit, created_on
FROM $db.dynamics_roles
ANTI JOIN (SELECT DISTINCT role_id FROM $db.dynamics_user_roles) USING (role_id);

CREATE OR REPLACE VIEW $db.vw_users_excessive_roles AS
SELECT user_id, user_name, full_name, business_unit, count(*) AS role_count
FROM $db.dynamics_user_roles GROUP BY ALL HAVING role_count > 5;

CREATE OR REPLACE VIEW $db.vw_laptops_summary AS
SELECT department, site, status, brand, count(*) AS device_count,
    count_if(days_left < 0) AS expired_warranty,
    count_if(days_left BETWEEN 0 AND 90) AS expiring_90d
FROM (SELECT *, datediff(warranty_expiry, $today) AS days_left FROM $db.assets_laptops)
GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_laptops_unassigned AS
SELECT * FROM $db.assets_laptops
WHERE nvl(assigned_to, '') = ''
    AND status IN ('In Stock', 'Stock', 'Stock Ready', 'Stock Not Ready');

CREATE OR REPLACE VIEW $db.vw_asset_ad_match AS
WITH laptops AS (
    SELECT workbook, sheet, row_no, asset_tag, brand, model, assigned_to,
        department AS asset_dept, site AS asset_site
    FROM $db.assets_laptops
), spellings AS (
    SELECT DISTINCT asset_tag, spelling FROM laptops
    LATERAL VIEW explode(array(lower(asset_tag), replace(lower(asset_tag), '-'))) AS spelling
), computers AS (
    SELECT * FROM spellings JOIN $db.ad_computers ON lower(computer_name) = spelling
)
SELECT laptops.*, computer_name AS ad_computer_name, os AS ad_os, os_version AS ad_os_version,
    enabled AS ad_enabled, last_logon AS ad_last_logon, ou AS ad_ou,
    CASE WHEN computer_name IS NULL THEN 'No AD record'
        WHEN NOT enabled THEN 'Disabled in AD' ELSE 'Matched' END AS match_status
FROM laptops LEFT JOIN computers ON computers.asset_tag = laptops.asset_tag;

CREATE OR REPLACE VIEW $db.vw_zabbix_active_problems AS
SELECT problem_id, host_id, host_name, h.host_group, ip_address, severity, severity_level,
    problem_name, acknowledged, suppressed, clock AS started_at, age_seconds,
    (age_seconds / 3600.0)::DECIMAL(12, 1) AS age_hours
FROM (
    SELECT *, unix_seconds(timestamp_micros(unix_micros($now) - unix_micros(clock))) AS age_seconds
    FROM $db.zabbix_problems WHERE status = 'PROBLEM'
) LEFT JOIN $db.zabbix_hosts h ON hostname = coalesce(nullif(host_technical, ''), host_name);

CREATE OR REPLACE VIEW $db.vw_zabbix_active_problem_counts AS
SELECT severity, severity_level, host_group, count(*) AS problem_count,
    count_if(acknowledged) AS acknowledged_count,
    count_if(NOT acknowledged) AS unacknowledged_count
FROM $db.zabbix_problems WHERE status = 'PROBLEM' GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_zabbix_problem_trend AS
SELECT date_from_unix_date(int(floor(unix_seconds(clock) / 86400))) AS alert_date, severity,
    count(*) AS problem_count, avg(duration_seconds) / 3600 AS avg_duration_hours
FROM $db.zabbix_problems WHERE clock >= $days_ago_30 GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_kaspersky_overview AS
SELECT group_name, protection_status, count(*) AS device_count,
    sum(threats_detected) AS total_threats, sum(vulnerabilities_count) AS total_vulnerabilities,
    count_if(real_time_protection IS NOT TRUE) AS rt_protection_off,
    count_if(unscanned) AS not_scanned_7d, count_if(outdated) AS outdated_bases
FROM (
    SELECT *, last_scan < $days_ago_7 AS unscanned,
        av_bases_date < $days_ago_3 AS outdated
    FROM $db.kaspersky_devices WHERE is_managed
) GROUP BY ALL;

CREATE OR REPLACE VIEW $db.vw_ticket_alert_correlation AS
WITH moments AS (
    SELECT date_from_unix_date(int(floor(unix_seconds(moment) / 86400))) AS calendar_day, is_ticket,
        moment >= $days_ago_30 AS recent
    FROM (
        SELECT created_time AS moment, true AS is_ticket FROM $db.sdp_tickets
        UNION ALL SELECT clock, false FROM $db.zabbix_problems
    )
), daily AS (
    SELECT calendar_day, count_if(is_ticket) AS tickets, count_if(NOT is_ticket) AS problems,
        count_if(recent AND is_ticket) AS new_tickets,
        count_if(recent AND NOT is_ticket) AS new_problems
    FROM moments GROUP BY calendar_day HAVING max(recent)
)
SELECT *, (SELECT count(*) FROM $db.kaspersky_devices WHERE protection_status = 'Critical')
    AS critical_devices
FROM (
    SELECT if(tickets > 0, calendar_day, NULL) AS day,
        sum(if(new_problems > 0, tickets, new_tickets)) AS tickets_created,
        sum(if(new_tickets > 0, problems, new_problems)) AS alerts
    FROM daily GROUP BY ALL
);
