-- uses: load_asset_register, sync_directory_computers
SELECT workbook, sheet, row_no, asset_tag, brand, model, assigned_to, department AS asset_dept,
    site AS asset_site, c.computer_name AS ad_computer_name, os AS ad_os,
    os_version AS ad_os_version, enabled AS ad_enabled, last_logon AS ad_last_logon, ou AS ad_ou,
    CASE WHEN c.computer_name IS NULL THEN 'No AD record' WHEN enabled THEN 'Matched'
        ELSE 'Disabled in AD' END AS match_status
FROM (SELECT *, lower(asset_tag) AS tag, replace(tag, '-', '') AS bare FROM load_asset_register)
LEFT JOIN (SELECT *, lower(computer_name) AS name FROM sync_directory_computers) c
    ON name = tag OR name = bare
