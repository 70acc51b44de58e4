-- uses: sync_role_assignments
SELECT role_count, count(*) AS user_count
FROM (SELECT count(*) AS role_count FROM sync_role_assignments GROUP BY user_id) GROUP BY ALL
