-- uses: load_asset_register
SELECT row_number() OVER (ORDER BY count(*) DESC, model)::INTEGER AS model_rank, model,
    count(*) AS laptop_count
FROM load_asset_register WHERE model IS NOT NULL GROUP BY model QUALIFY model_rank <= 10
