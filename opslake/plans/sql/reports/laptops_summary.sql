-- uses: load_asset_register
SELECT department, site, status, brand, count(*) AS device_count,
    count(*) FILTER (warranty_expiry < DATE '2024-01-31') AS expired_warranty,
    count(*) FILTER (warranty_expiry - DATE '2024-01-31' BETWEEN 0 AND 90) AS expiring_90d
FROM load_asset_register GROUP BY ALL
