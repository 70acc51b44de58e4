-- uses: sync_directory_users, sync_user_licenses, load_asset_register
WITH cloud AS (
    SELECT *, count(DISTINCT sku_id) OVER (PARTITION BY email) AS skus FROM sync_user_licenses
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY user_id, sku_id) = 1
)
SELECT u.sam_account, u.upn, lower(coalesce(u.email, u.upn)) AS canonical_email, u.display_name,
    first_name, last_name, coalesce(u.department, c.department) AS department,
    coalesce(u.title, c.job_title) AS job_title, ou AS ad_ou, enabled AS ad_enabled, locked_out,
    is_service_account, last_logon AS ad_last_logon, pwd_last_set, c.upn AS entra_upn,
    c.display_name AS entra_display_name, c.account_enabled AS entra_enabled,
    coalesce(skus, 0) AS license_count,
    (SELECT min(asset_tag) FROM load_asset_register
        WHERE word <> '' AND contains(lower(assigned_to), word)) AS laptop_asset_tag
FROM (SELECT *, split_part(lower(display_name), ' ', 1) AS word FROM sync_directory_users) u
LEFT JOIN cloud c ON c.email = lower(coalesce(u.email, u.upn))
WHERE NOT is_service_account
