-- uses: load_threat_summary, directory_user_records
SELECT username, sam_account IS NOT NULL AS found, sam_account, display_name, distinguished_name,
    upn, email, department, title, manager_cn, last_logon, enabled, pwd_no_expire,
    list_transform(member_of_dns, lambda dn: coalesce(
        list_filter(regexp_extract_all(dn, '(?:\\,|[^,])+'), lambda c: c ILIKE 'CN=%')[1][4:], dn
    )) AS group_names
FROM load_threat_summary LEFT JOIN directory_user_records ON lower(sam_account) = username
QUALIFY row_number() OVER (
    PARTITION BY username ORDER BY exported_at DESC, distinguished_name DESC) = 1
