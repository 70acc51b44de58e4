-- The true numbers that approx_license_reach estimates.
-- uses: sync_user_licenses
SELECT department, sku_id, count(*) AS assignment_count, count(DISTINCT user_id) AS users
FROM sync_user_licenses WHERE sku_id IS NOT NULL AND department <> ''
GROUP BY CUBE (department, sku_id) HAVING count(*) > 0
