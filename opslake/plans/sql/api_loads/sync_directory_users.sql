-- uses: directory_user_records
WITH history AS (
    SELECT first(r ORDER BY exported_at, distinguished_name) AS f,
        last(r ORDER BY exported_at, distinguished_name) AS l
    FROM directory_user_records r WHERE sam_account IS NOT NULL GROUP BY sam_account
)
SELECT f.sam_account, f.upn, l.email, l.display_name, f.first_name, f.last_name, l.department,
    l.title, f.company, f.office, f.phone, f.mobile, f.description, f.manager_dn, f.manager_cn,
    f.member_of_dns, f.ou, f.object_sid, l.enabled, l.locked_out, f.pwd_no_expire,
    l.is_service_account, f.created, l.modified, l.last_logon, f.pwd_last_set, f.distinguished_name
FROM history
