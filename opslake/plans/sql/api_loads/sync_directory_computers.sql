-- uses: domain_entries
WITH history AS (
    SELECT cn[1] AS computer_name,
        first(e ORDER BY exported_at, dn) AS f, last(e ORDER BY exported_at, dn) AS l
    FROM domain_entries e WHERE list_contains(object_class, 'computer') AND cn[1] <> '' GROUP BY 1
)
SELECT computer_name, nullif(f.dns_host_name[1], '') AS dns_hostname,
    nullif(l.operating_system[1], '') AS os,
    nullif(l.operating_system_version[1], '') AS os_version,
    nullif(f.description[1], '') AS description, nullif(f.location[1], '') AS location,
    f.nearest_ou AS ou, f.dn AS distinguished_name, l.flags & 2 = 0 AS enabled, f.created,
    l.tick_times[1] AS last_logon
FROM history
