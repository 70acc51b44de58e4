-- uses: sync_license_skus, sync_user_licenses
SELECT department, s.friendly_name, count(DISTINCT user_id) AS user_count
FROM sync_user_licenses JOIN sync_license_skus s USING (sku_id) WHERE department <> '' GROUP BY ALL
