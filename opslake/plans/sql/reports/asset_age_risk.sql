-- uses: load_asset_register
SELECT CASE WHEN production_year <= 2020 THEN 'Critical'
        WHEN production_year IN (2021, 2022) THEN 'Aging'
        WHEN production_year IN (2023, 2024) THEN 'Active' END AS age_band,
    count(*) AS laptop_count
FROM load_asset_register GROUP BY ALL
