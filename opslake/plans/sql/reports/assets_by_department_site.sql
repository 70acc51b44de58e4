-- uses: load_asset_register
SELECT department, count(*) FILTER (site ILIKE 'egypt') AS egypt,
    count(*) FILTER (site ILIKE 'ksa') AS ksa, count(site) - egypt - ksa AS other_sites,
    count(*) - count(site) AS no_site, count(*) AS laptop_count
FROM load_asset_register GROUP BY department
