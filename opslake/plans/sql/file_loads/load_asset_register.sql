-- uses: laptop_sheet_records
WITH winners AS (
    SELECT * FROM laptop_sheet_records
    QUALIFY row_number() OVER (PARTITION BY asset_tag, serial_number ORDER BY list_position(
        ['Notebooks (Delivered)', 'Notebooks (Stock)', 'Notebooks (Stock) (2)',
            'Notebooks (Ext. Maintenance)', 'Old Notebooks (Donation)'], sheet
    ), workbook, row_no) = 1
)
SELECT CASE WHEN lower(COLUMNS(*)::VARCHAR) <> 'null' THEN COLUMNS(*) END FROM winners
