-- uses: titled_cells
WITH records AS (
    SELECT workbook, sheet, row_no, coalesce(c['asset id'], c['asset tag']) AS asset_id,
        coalesce(c['type'], if(sheet = 'Server Room', 'Server', 'Network/Other')) AS asset_type,
        coalesce(c['manufacturer'], c['brand']) AS manufacturer, c['model'] AS model,
        coalesce(c['serial no'], c['serial number'], c['s/n']) AS serial_no,
        coalesce(c['location'], c['site']) AS location
    FROM titled_cells WHERE sheet IN ('Others (Stock)', 'Server Room', 'Others')
)
SELECT CASE WHEN lower(COLUMNS(*)::VARCHAR) <> 'null' THEN COLUMNS(*) END FROM records
