-- uses: domain_entries
SELECT dn AS distinguished_name,
    last(nullif(ou[1], '') ORDER BY exported_at) AS ou_name,
    last(nullif(description[1], '') ORDER BY exported_at) AS description,
    (len(string_split(upper(dn), 'OU=')) - 1)::INTEGER AS depth,
    array_to_string(components[2:], ',') AS parent_dn,
    coalesce(array_to_string(
        list_reverse([c[4:] FOR c IN components IF c ILIKE 'OU=%']), ' > '), '') AS path,
    first(created ORDER BY exported_at) AS created
FROM domain_entries WHERE list_contains(object_class, 'organizationalUnit')
GROUP BY dn, components
