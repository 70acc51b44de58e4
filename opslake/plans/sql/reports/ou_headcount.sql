-- uses: sync_directory_ous, sync_directory_users
WITH accounts AS (
    SELECT replace(lower(distinguished_name), '\,', chr(1)) AS dn FROM sync_directory_users
), units AS (
    SELECT *, ',' || replace(lower(distinguished_name), '\,', chr(1)) AS tail
    FROM sync_directory_ous
)
SELECT distinguished_name, ou_name, depth, path,
    count(dn) FILTER (dn = split_part(dn, ',', 1) || tail) AS direct_users,
    count(dn) AS subtree_users
FROM units LEFT JOIN accounts ON ends_with(dn, tail) GROUP BY ALL
