-- uses: sync_user_licenses
SELECT * EXCLUDE (upn, created_datetime) REPLACE (coalesce(email, '') AS email)
FROM sync_user_licenses WHERE sku_id IS NOT NULL
