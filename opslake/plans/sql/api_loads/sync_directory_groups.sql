-- uses: domain_entries
WITH history AS (
    SELECT cn[1] AS group_name,
        first(e ORDER BY exported_at, dn) AS f, last(e ORDER BY exported_at, dn) AS l,
        coalesce(try_cast(last(group_type[1] ORDER BY exported_at, dn) AS BIGINT), 0) AS code,
        MAP {2: 'Global', 4: 'Domain Local', 8: 'Universal'} AS scopes
    FROM domain_entries e WHERE list_contains(object_class, 'group') AND cn[1] <> '' GROUP BY 1
)
SELECT group_name,
    coalesce(scopes[code] || ' Distribution', scopes[code + 2147483648] || ' Security',
        code::VARCHAR) AS group_type,
    nullif(f.description[1], '') AS description,
    coalesce(len(l.member), 0)::INTEGER AS member_count,
    list_transform(coalesce(f.member_of, []), lambda parent: coalesce(
        list_filter(regexp_extract_all(parent, '(?:\\,|[^,])+'), lambda c: c ILIKE 'CN=%')[1][4:],
        parent
    )) AS parent_groups,
    f.nearest_ou AS ou, f.dn AS distinguished_name
FROM history
