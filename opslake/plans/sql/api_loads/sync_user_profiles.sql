-- uses: directory_user_records
SELECT lower(sam_account) AS username, sam_account, display_name, distinguished_name, upn, email,
    department, title, manager_cn, last_logon, enabled, pwd_no_expire,
    list_transform(member_of_dns, lambda parent: coalesce(
        list_filter(regexp_extract_all(parent, '(?:\\,|[^,])+'), lambda c: c ILIKE 'CN=%')[1][4:],
        parent
    )) AS group_names
FROM directory_user_records WHERE sam_account IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY lower(sam_account) ORDER BY exported_at DESC, distinguished_name DESC) = 1
