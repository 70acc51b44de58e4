-- uses: load_asset_register
SELECT count(*) FILTER (status ILIKE 'On Hand') AS delivered,
    count(*) FILTER (status ILIKE 'Stock Ready') AS stock_ready,
    count(*) FILTER (lower(lifecycle_stage) IN ('maintenance', 'external maintenance'))
        AS under_maintenance,
    count(*) FILTER (lifecycle_stage ILIKE 'Scrapped') AS scrapped,
    count(*) FILTER (lifecycle_stage ILIKE 'Donated') AS donated,
    count(*) FILTER (production_year <= 2020) AS critical_age,
    count(*) FILTER (production_year IN (2021, 2022)) AS aging,
    count(*) FILTER (production_year IN (2023, 2024)) AS active_age,
    count(*) FILTER (site ILIKE 'Egypt') AS egypt_laptops,
    count(*) FILTER (site ILIKE 'KSA') AS ksa_laptops,
    if(delivered = 0, 0, 100 * critical_age / delivered) AS refresh_urgency_pct
FROM load_asset_register
