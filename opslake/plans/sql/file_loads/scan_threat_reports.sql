-- DuckDB has no XML parser. These patterns read the plain markup that the console writes.
WITH sheets AS (
    SELECT report_id, generate_subscripts(found, 1) AS sheet_no, unnest(found) AS sheet_xml
    FROM (
        SELECT report_id, regexp_extract_all(body, '(?s)<Worksheet .*?</Worksheet>') AS found
        FROM threat_reports WHERE regexp_matches(body, '</Workbook>\s*$')
    )
), sheet_rows AS (
    SELECT report_id, sheet_no, sheet, generate_subscripts(found, 1) AS row_no,
        regexp_extract_all(unnest(found), '(?s)<Cell[^>]*/>|<Cell.*?</Cell>') AS cell_xmls
    FROM (
        SELECT *, regexp_extract(sheet_xml, 'ss:Name="([^"]*)"', 1) AS sheet,
            regexp_extract_all(sheet_xml, '(?s)<Row/>|<Row>.*?</Row>') AS found
        FROM sheets
    )
), single_cells AS (
    SELECT * EXCLUDE (cell_xmls), generate_subscripts(cell_xmls, 1) AS n, unnest(cell_xmls) AS xml
    FROM sheet_rows
), placed AS (
    SELECT report_id, sheet_no, sheet, row_no,
        n + coalesce(last_value(
            try_cast(regexp_extract(xml, 'ss:Index="(\d+)"', 1) AS INTEGER) - n IGNORE NULLS
        ) OVER (PARTITION BY report_id, sheet_no, row_no ORDER BY n), 0) AS place,
        trim(regexp_replace(xml, '<[^>]*>', '', 'g'), E' \t\r\n')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&amp;', '&') AS cell
    FROM single_cells
), filled AS (
    SELECT report_id, sheet_no, sheet, row_no, max(place) AS width,
        map_from_entries(list((place, cell))) AS cell_at
    FROM placed WHERE cell <> '' GROUP BY ALL
)
SELECT report_id, sheet_no::INTEGER AS sheet_no, sheet, row_no::INTEGER AS row_no,
    [cell_at[place] FOR place IN generate_series(1, width)] AS cells
FROM filled
