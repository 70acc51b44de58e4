-- uses: load_asset_register
SELECT date_trunc('month', delivery_date)::DATE AS delivery_month, count(*) AS laptop_count
FROM load_asset_register WHERE delivery_date IS NOT NULL GROUP BY ALL
