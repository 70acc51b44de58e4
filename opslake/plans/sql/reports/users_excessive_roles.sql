-- uses: sync_role_assignments
SELECT user_id, user_name, full_name, business_unit, count(*) AS role_count
FROM sync_role_assignments GROUP BY ALL HAVING count(*) > 5
