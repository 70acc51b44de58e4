-- uses: sync_directory_groups, sync_directory_users, transitive_members
WITH requested AS (
    SELECT DISTINCT lower(group_name) AS requested_name FROM sync_directory_groups
    WHERE group_type LIKE '%Security'
), latest AS (
    SELECT lower(cn[1]) AS requested_name, lower(dn) AS group_dn,
        nullif(description[1], '') AS description
    FROM domain_entries WHERE list_contains(object_class, 'group')
    QUALIFY row_number() OVER (PARTITION BY lower(dn) ORDER BY exported_at DESC, dn DESC) = 1
), accounts AS (
    SELECT lower(distinguished_name) AS member_dn, sam_account, display_name, email, enabled
    FROM sync_directory_users
    QUALIFY row_number() OVER (PARTITION BY member_dn ORDER BY sam_account) = 1
)
SELECT * FROM requested LEFT JOIN latest USING (requested_name)
LEFT JOIN transitive_members USING (group_dn) LEFT JOIN accounts USING (member_dn)
