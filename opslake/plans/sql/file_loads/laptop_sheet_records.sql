-- uses: titled_cells
WITH records AS (
    SELECT workbook, sheet, row_no, 'Delivered' AS lifecycle_stage,
        coalesce(c['asset id'], c['asset tag'], c['computer name']) AS asset_tag,
        c['computer name'] AS computer_name, coalesce(c['brand'], c['manufacturer']) AS brand,
        c['model'] AS model, coalesce(c['serial number'], c['s/n']) AS serial_number,
        coalesce(c['associated to'], c['assigned to'], c['user'], c['employee']) AS assigned_to,
        c['email'] AS assigned_email, coalesce(c['department'], c['dept']) AS department,
        coalesce(c['location'], c['site'], c['country']) AS site,
        coalesce(c['status'], 'On Hand') AS status,
        try_cast(c['production year'][:4] AS INTEGER) AS made,
        list_transform(
            [c['purchase date'], coalesce(c['given date'], c['delivery date']),
                c['warranty expiry']],
            lambda d: CASE
                WHEN regexp_full_match(d, '\d{5}') THEN DATE '1899-12-30' + d::INTEGER
                WHEN regexp_full_match(d, '\d{4}-\d\d-\d\d([ T]\d+:\d\d.*)?')
                    THEN try_cast(d[:10] AS DATE)
                WHEN regexp_full_match(d, '\d+/\d+/\d{4}') THEN try_strptime(d, '%m/%d/%Y')::DATE
            END
        ) AS dates,
        coalesce(c['notes'], c['remarks']) AS notes
    FROM titled_cells WHERE sheet = 'Notebooks (Delivered)'
    UNION ALL BY NAME
    SELECT workbook, sheet, row_no, 'Stock' AS lifecycle_stage,
        coalesce(c['serial number'], c['s/n']) AS serial_number,
        coalesce(c['computer name'], serial_number) AS asset_tag, asset_tag AS computer_name,
        CASE WHEN c['status'] ILIKE '%not%' THEN 'Stock Not Ready'
            WHEN c['status'] ILIKE '%ready%' THEN 'Stock Ready' ELSE 'Stock' END AS status,
        coalesce(c['brand'], c['manufacturer']) AS brand, c['model'] AS model,
        coalesce(c['location'], c['site']) AS site,
        coalesce(c['condition'], c['notes'], c['remarks']) AS notes
    FROM titled_cells WHERE sheet IN ('Notebooks (Stock)', 'Notebooks (Stock) (2)')
    UNION ALL BY NAME
    SELECT workbook, sheet, row_no, 'Maintenance' AS lifecycle_stage,
        coalesce(c['serial number'], c['s/n']) AS serial_number,
        coalesce(c['computer name'], c['serial number']) AS asset_tag, asset_tag AS computer_name,
        'Under Maintenance' AS status, c['brand'] AS brand, c['model'] AS model,
        c['location'] AS site, coalesce(c['state'], c['notes']) AS notes
    FROM titled_cells WHERE sheet = 'Notebooks (Ext. Maintenance)'
    UNION ALL BY NAME
    SELECT workbook, sheet, row_no, 'Donated' AS lifecycle_stage,
        coalesce(c['serial number'], c['s/n']) AS serial_number, serial_number AS asset_tag,
        'Donated' AS status, c['brand'] AS brand, c['model'] AS model,
        coalesce(c['notes'], c['status']) AS notes
    FROM titled_cells WHERE sheet = 'Old Notebooks (Donation)'
)
SELECT workbook, sheet, row_no, asset_tag, computer_name, brand, model, serial_number, assigned_to,
    assigned_email, department, site, status, lifecycle_stage, dates[1] AS purchase_date,
    if(made BETWEEN 2000 AND 2030, made, NULL) AS production_year, dates[2] AS delivery_date,
    dates[3] AS warranty_expiry, notes
FROM records WHERE asset_tag IS NOT NULL OR lifecycle_stage = 'Delivered'
