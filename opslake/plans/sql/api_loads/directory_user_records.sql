-- uses: domain_entries
SELECT dn AS distinguished_name, exported_at,
    nullif(sam_account_name[1], '') AS sam_account,
    nullif(user_principal_name[1], '') AS upn,
    lower(coalesce(nullif(mail[1], ''), upn)) AS email,
    nullif(display_name[1], '') AS display_name,
    nullif(given_name[1], '') AS first_name,
    nullif(sn[1], '') AS last_name,
    nullif(department[1], '') AS department,
    nullif(title[1], '') AS title,
    nullif(company[1], '') AS company,
    nullif(office[1], '') AS office,
    nullif(telephone_number[1], '') AS phone,
    nullif(mobile[1], '') AS mobile,
    nullif(description[1], '') AS description,
    nullif(manager[1], '') AS manager_dn,
    coalesce(
        list_filter(regexp_extract_all(manager_dn, '(?:\\,|[^,])+'),
            lambda c: c ILIKE 'CN=%')[1][4:],
        manager_dn
    ) AS manager_cn,
    coalesce(member_of, []) AS member_of_dns,
    nearest_ou AS ou,
    CASE WHEN len(b) = 8 + 4 * b[2] THEN 'S-' || array_to_string(
        [b[1], list_reduce(b[3:8], lambda high, low: high * 256 + low)] || list_transform(
            range(9, len(b), 4),
            lambda i: b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24)
        ), '-') END AS object_sid,
    flags & 2 = 0 AS enabled,
    flags & 16 <> 0 AS locked_out,
    flags & 65536 <> 0 AS pwd_no_expire,
    (regexp_matches(dn, 'OU=Service ?Accounts') OR sam_account ILIKE '%svc%'
        OR e.description[1] ILIKE '%service%') IS TRUE AS is_service_account,
    created,
    try_strptime(when_changed[1], '%Y%m%d%H%M%S.0Z') AS modified,
    tick_times[1] AS last_logon,
    tick_times[2] AS pwd_last_set
FROM (
    SELECT *, list_transform(
        regexp_extract_all(hex(object_sid), '..'), lambda pair: ('0x' || pair)::BIGINT) AS b
    FROM domain_entries WHERE list_contains(object_class, 'user')
) e
