"""Tests for loading .xlsx workbooks and sheet rows into the asset tables."""

from collections import defaultdict
from pathlib import Path

from opslake import tables
from opslake.operators import asset_sheets
from opslake.plans import file_loads
from opslake.sources.landing import ASSET_SHEET_ROWS, ASSET_WORKBOOKS
from tests.documents import parse_xlsx_with_regex, make_xlsx, make_xlsx_from_xml
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    run_duckdb_query,
    make_df,
    write_feed,
    read_feed,
)

DELIVERED = "Notebooks (Delivered)"
STOCK = "Notebooks (Stock)"


def make_sheet_rows(sheet_name, *rows, workbook="a.xlsx", first_row=3):
    return [
        {"workbook": workbook, "sheet": sheet_name, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, start=first_row)
    ]


def test_parses_shared_inline_rich_text_and_numeric_cells(spark, folder):
    shared_strings_xml = (
        "<si><t>a &amp; b</t></si><si><t/></si>"
        "<si><r><t>ri</t></r><r><rPr/><t>ch</t></r><rPh><t>hint</t></rPh></si>"
    )
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2"><v>45323</v></c>'
        '<c t="s"><v>2</v></c><c t="s"><v>1</v></c></row>'
        '<row><c r="A3" t="s"><v>1</v></c></row>'
        '<row><c r="AB4" t="inlineStr"><is><t> </t></is></c></row>'
    )
    content = make_xlsx_from_xml({"Empty": "", "Data": rows_xml}, shared_strings_xml)
    write_feed(folder, ASSET_WORKBOOKS, [{"workbook": "w", "content": content}])
    assert_rows(
        file_loads.scan_asset_workbooks(spark, folder),
        "sheet sheet_no row_no cells",
        [
            ("Data", 2, 2, ["a & b", None, "45323", "rich"]),
            ("Data", 2, 4, [None] * 27 + [" "]),
        ],
    )


def test_corrupt_workbooks_are_quarantined_without_partial_rows(spark, folder, store):
    valid_xlsx = make_xlsx({"S": {1: ["x"]}})
    # Synthetic files, deliberately corrupted.
    malformed_sheet_xlsx = make_xlsx_from_xml(
        {"S": '<row r="1"><c><v>1</v></c></row>', "T": "<row>"}
    )
    corrupt_zip = valid_xlsx[:60] + bytes(40) + valid_xlsx[100:]
    contents = [
        None,
        b"",
        b"text",
        valid_xlsx[:-30],
        malformed_sheet_xlsx,
        corrupt_zip,
        valid_xlsx,
    ]
    files = [
        {"workbook": str(n), "content": content} for n, content in enumerate(contents)
    ]
    write_feed(folder, ASSET_WORKBOOKS, files)
    assert_rows(
        file_loads.scan_asset_workbooks(spark, folder, store), "workbook", [("6",)]
    )
    assert store.read(tables.quarantine_table("asset_workbooks")).count() == 6


def test_workbook_load_matches_sheet_row_load(spark, small_feeds, folder, store):
    workbooks = defaultdict(lambda: defaultdict(dict))
    for row in read_feed(small_feeds, ASSET_SHEET_ROWS).to_pylist():
        workbooks[row["workbook"]][row["sheet"]][row["row_no"]] = row["cells"]
    write_feed(
        folder,
        ASSET_WORKBOOKS,
        [{"workbook": k, "content": make_xlsx(v)} for k, v in workbooks.items()],
    )
    non_empty_rows = [
        r
        for r in read_feed(small_feeds, ASSET_SHEET_ROWS).to_pylist()
        if any(r["cells"])
    ]
    write_feed(folder, ASSET_SHEET_ROWS, non_empty_rows)

    laptops_df = file_loads.load_asset_workbooks(spark, folder, store)
    assert_same_rows(laptops_df, run_duckdb_query(folder, "load_asset_register"))
    assert_same_rows(
        store.read(tables.OTHER_ASSETS), run_duckdb_query(folder, "load_other_assets")
    )


def test_workbook_scan_matches_reference_parser(spark, feeds):
    expected = [
        (file["workbook"], *row)
        for file in read_feed(feeds, ASSET_WORKBOOKS).to_pylist()
        for row in parse_xlsx_with_regex(file["content"])
    ]
    assert expected
    scanned_df = file_loads.scan_asset_workbooks(spark, feeds)
    assert_rows(scanned_df, "workbook sheet sheet_no row_no cells", expected)


def test_workbook_load_matches_asset_register_sql(spark, feeds, folder):
    rows = file_loads.scan_asset_workbooks(spark, feeds).drop("sheet_no").toArrow()
    write_feed(folder, ASSET_SHEET_ROWS, rows)
    expected = run_duckdb_query(folder, "load_asset_register")
    assert len(expected) > 0
    assert_same_rows(file_loads.load_asset_workbooks(spark, feeds), expected)


def test_loads_raw_xlsx_files_from_glob(spark, folder):
    Path(folder, "office.xlsx").write_bytes(
        make_xlsx({DELIVERED: {1: ["Asset ID"], 2: ["LT-1"]}})
    )
    laptops_df = file_loads.load_asset_workbooks(spark, f"{folder}/*.xlsx")
    assert_rows(laptops_df, "asset_tag", [("LT-1",)])


def test_fields_coalesce_by_header_priority_then_column_position(spark):
    header = ["Site", " LOCATION\t", None, "location", "Production Year"]
    rows = make_sheet_rows(
        DELIVERED,
        header,
        ["s", " first\n", "x", "second", "2021.0"],
        ["s", "N/A", "x", "second", "1999"],
        ["s", "-"],
        [],
    )
    rows_after_gap = make_sheet_rows(DELIVERED, ["far"], first_row=1_000_000)
    assert_rows(
        asset_sheets.parse_laptops(
            make_df(spark, ASSET_SHEET_ROWS, rows + rows_after_gap)
        ),
        "row_no site production_year status",
        [
            (4, "first", 2021, "On Hand"),
            (5, "second", None, "On Hand"),
            (6, "s", None, "On Hand"),
            (7, None, None, "On Hand"),
            (1_000_000, "far", None, "On Hand"),
        ],
    )


def test_asset_tag_and_status_depend_on_lifecycle_stage(spark):
    rows = [
        *make_sheet_rows(
            STOCK,
            ["S/N", "Status"],
            ["1", "READY"],
            ["2", "notebook ready"],
            ["3"],
            ["", "x"],
        ),
        *make_sheet_rows(
            "Notebooks (Ext. Maintenance)", ["S/N", "Serial Number"], ["4"], ["x", "5"]
        ),
        *make_sheet_rows("Old Notebooks (Donation)", ["S/N"], ["6"]),
        *make_sheet_rows("Unknown", ["S/N"], ["7"]),
    ]
    assert_rows(
        asset_sheets.parse_laptops(make_df(spark, ASSET_SHEET_ROWS, rows)),
        "asset_tag computer_name status",
        [
            ("1", "1", "Stock Ready"),
            ("2", "2", "Stock Not Ready"),
            ("3", "3", "Stock"),
            ("5", "5", "Under Maintenance"),
            ("6", None, "Donated"),
        ],
    )


def test_supports_custom_sheet_layout(spark):
    rows_df = make_df(
        spark, ASSET_SHEET_ROWS, make_sheet_rows("Written Off", ["Tag"], ["LT-9"])
    )
    layouts = {
        "Written Off": asset_sheets.SheetLayout("Scrapped", {"asset_tag": ("Tag",)})
    }
    register_df = asset_sheets.build_laptop_register(rows_df, layouts)
    assert_rows(register_df, "asset_tag lifecycle_stage", [("LT-9", "Scrapped")])


def test_register_load_keeps_first_duplicate_and_overwrites_table(spark, folder, store):
    store.replace(
        tables.LAPTOPS, make_df(spark, tables.LAPTOPS, [{"asset_tag": "earlier"}])
    )
    header = ["Computer Name", "S/N"]
    rows = [
        *make_sheet_rows(STOCK, header, ["lt", "1"], ["LT", "1"]),
        *make_sheet_rows(
            DELIVERED, header, ["lt", "1"], [], [], ["NULL"], workbook="b.xlsx"
        ),
    ]
    write_feed(folder, ASSET_SHEET_ROWS, rows)
    assert_rows(
        file_loads.load_asset_register(spark, folder, store),
        "workbook row_no asset_tag",
        [
            ("a.xlsx", 5, "LT"),
            ("b.xlsx", 4, "lt"),
            ("b.xlsx", 5, None),
            ("b.xlsx", 7, None),
        ],
    )
    stage_counts_df = store.read(tables.LAPTOPS_PER_STAGE)
    assert_rows(
        stage_counts_df, "lifecycle_stage item_count", [("Delivered", 3), ("Stock", 1)]
    )
