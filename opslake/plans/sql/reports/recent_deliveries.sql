-- uses: load_asset_register
SELECT workbook, row_no, asset_tag, brand, model, assigned_to, department, site, delivery_date
FROM load_asset_register WHERE delivery_date IS NOT NULL
ORDER BY delivery_date DESC, workbook, row_no LIMIT 20
