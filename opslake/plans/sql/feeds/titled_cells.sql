-- Every data row of every asset sheet, as a map from header to its leftmost cleaned value.
WITH below_header AS (
    SELECT *, first_value(cells) OVER sheet_rows AS header FROM asset_sheet_rows
    WINDOW sheet_rows AS (PARTITION BY workbook, sheet ORDER BY row_no)
    QUALIFY row_number() OVER sheet_rows > 1
), single_cells AS (
    SELECT workbook, sheet, row_no, generate_subscripts(header, 1) AS place,
        lower(trim(unnest(header), E' \t\r\n')) AS title, trim(unnest(cells), E' \t\r\n') AS cell
    FROM below_header
), leftmost AS (
    SELECT workbook, sheet, row_no, title, arg_min(cell, place) AS cell FROM single_cells
    WHERE title IS NOT NULL AND lower(cell) NOT IN ('', '-', 'n/a', 'nan', 'nat', 'none')
    GROUP BY ALL
)
SELECT workbook, sheet, row_no, c FROM below_header
LEFT JOIN (
    SELECT workbook, sheet, row_no, map_from_entries(list((title, cell))) AS c
    FROM leftmost GROUP BY ALL
) USING (workbook, sheet, row_no)
