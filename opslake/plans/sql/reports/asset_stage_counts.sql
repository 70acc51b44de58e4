-- uses: load_asset_register, load_other_assets
SELECT 'laptops' AS register, lifecycle_stage AS label, count(*) AS item_count
FROM load_asset_register GROUP BY ALL
UNION ALL
SELECT 'other', asset_type, count(*) FROM load_other_assets GROUP BY ALL
