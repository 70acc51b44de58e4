-- uses: sync_directory_users
WITH RECURSIVE links AS (
    SELECT u.sam_account, min(m.sam_account) AS manager_account FROM sync_directory_users u
    LEFT JOIN sync_directory_users m ON lower(m.distinguished_name) = lower(u.manager_dn)
    GROUP BY ALL
), chains AS (
    SELECT sam_account, [sam_account] AS chain FROM links WHERE manager_account IS NULL
    UNION ALL
    SELECT l.sam_account, list_append(chain, l.sam_account)
    FROM chains c JOIN links l ON l.manager_account = c.sam_account
), below AS (
    SELECT sam_account, count(*) - 1 AS total_reports
    FROM (SELECT unnest(chain) AS sam_account FROM chains) GROUP BY ALL
)
SELECT sam_account, manager_account, chain[1] AS top_account, (len(chain) - 1)::INTEGER AS depth,
    chain IS NULL AS cyclic,
    (SELECT count(*) FROM links r WHERE r.manager_account = l.sam_account) AS direct_reports,
    total_reports
FROM links l LEFT JOIN chains USING (sam_account) LEFT JOIN below USING (sam_account)
