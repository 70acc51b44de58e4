-- uses: load_asset_register
SELECT * FROM load_asset_register
WHERE coalesce(assigned_to, '') = ''
    AND status IN ('In Stock', 'Stock', 'Stock Ready', 'Stock Not Ready')
