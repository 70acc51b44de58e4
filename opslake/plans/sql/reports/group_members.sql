-- uses: domain_entries
WITH latest AS (
    SELECT lower(dn) AS group_dn, member FROM domain_entries
    WHERE list_contains(object_class, 'group')
    QUALIFY row_number() OVER (PARTITION BY lower(dn) ORDER BY exported_at DESC, dn DESC) = 1
)
SELECT DISTINCT group_dn, member_dn,
    coalesce(
        list_filter(regexp_extract_all(member_dn, '(?:\\,|[^,])+'), lambda c: c LIKE 'cn=%')[1][4:],
        member_dn
    ) AS member_cn,
    member_dn IN (SELECT group_dn FROM latest) AS is_group
FROM (SELECT group_dn, lower(unnest(member)) AS member_dn FROM latest) WHERE member_dn <> ''
