"""Parse hardware workbook sheets with varying headers into asset records with a uniform schema.

The input has one row per sheet row, with columns ``workbook``, ``sheet``, ``row_no`` and ``cells``.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.arrays import find_first
from opslake.functions.text import isin_ignore_case, lookup_label, stripped
from opslake.functions.times import from_sheet_date
from opslake.operators.merge import first_row_per_key
from opslake.tables import LAPTOPS, OTHER_ASSETS, Table

POSITION_COLUMNS = ("workbook", "sheet", "row_no")
DELIVERED = "Delivered"
STOCK = "Stock"
MAINTENANCE = "Maintenance"
DONATED = "Donated"

# Placeholders that users and export tools write for missing values.
NULL_PLACEHOLDERS = ("", "-", "n/a", "nan", "nat", "none")

PRODUCTION_YEAR_RANGE = (2000, 2030)

# Rows are joined to their header in blocks of 2**14, to spread a large sheet over many tasks.
_BLOCK_BITS = 14


@dataclass(frozen=True)
class SheetLayout:
    """Parsing configuration for a sheet.

    Attributes:
        kind: The lifecycle stage of the sheet's laptops, or the default type of its other assets.
        headers: The accepted headers for each field, in priority order.
    """

    kind: str
    headers: Mapping[str, tuple[str, ...]]


_DELIVERED_HEADERS = {
    "asset_tag": ("Asset ID", "Asset Tag", "Computer Name"),
    "computer_name": ("Computer Name",),
    "brand": ("Brand", "Manufacturer"),
    "model": ("Model",),
    "serial_number": ("Serial Number", "S/N"),
    "assigned_to": ("Associated to", "Assigned To", "User", "Employee"),
    "assigned_email": ("Email",),
    "department": ("Department", "Dept"),
    "site": ("Location", "Site", "Country"),
    "status": ("Status",),
    "purchase_date": ("Purchase Date",),
    "production_year": ("Production Year",),
    "delivery_date": ("Given Date", "Delivery Date"),
    "warranty_expiry": ("Warranty Expiry",),
    "notes": ("Notes", "Remarks"),
}
_STOCK_HEADERS = {
    "asset_tag": ("Computer Name", "Serial Number", "S/N"),
    "computer_name": ("Computer Name", "Serial Number", "S/N"),
    "serial_number": ("Serial Number", "S/N"),
    "status": ("Status",),
    "brand": ("Brand", "Manufacturer"),
    "model": ("Model",),
    "site": ("Location", "Site"),
    "notes": ("Condition", "Notes", "Remarks"),
}
_MAINTENANCE_HEADERS = {
    "asset_tag": ("Computer Name", "Serial Number"),
    "computer_name": ("Computer Name", "Serial Number"),
    "serial_number": ("Serial Number", "S/N"),
    "brand": ("Brand",),
    "model": ("Model",),
    "site": ("Location",),
    "notes": ("State", "Notes"),
}
_DONATION_HEADERS = {
    "asset_tag": ("Serial Number", "S/N"),
    "serial_number": ("Serial Number", "S/N"),
    "brand": ("Brand",),
    "model": ("Model",),
    "notes": ("Notes", "Status"),
}
_OTHER_HEADERS = {
    "asset_id": ("Asset ID", "Asset Tag"),
    "asset_type": ("Type",),
    "manufacturer": ("Manufacturer", "Brand"),
    "model": ("Model",),
    "serial_no": ("Serial No", "Serial Number", "S/N"),
    "location": ("Location", "Site"),
}

# Laptop sheet layouts by sheet name. Earlier sheets take precedence during deduplication.
LAPTOP_SHEETS = {
    "Notebooks (Delivered)": SheetLayout(DELIVERED, _DELIVERED_HEADERS),
    "Notebooks (Stock)": SheetLayout(STOCK, _STOCK_HEADERS),
    "Notebooks (Stock) (2)": SheetLayout(STOCK, _STOCK_HEADERS),
    "Notebooks (Ext. Maintenance)": SheetLayout(MAINTENANCE, _MAINTENANCE_HEADERS),
    "Old Notebooks (Donation)": SheetLayout(DONATED, _DONATION_HEADERS),
}
OTHER_SHEETS = {
    "Others (Stock)": SheetLayout("Network/Other", _OTHER_HEADERS),
    "Server Room": SheetLayout("Server", _OTHER_HEADERS),
    "Others": SheetLayout("Network/Other", _OTHER_HEADERS),
}


def parse_laptops(
    rows: DataFrame, sheets: Mapping[str, SheetLayout] = LAPTOP_SHEETS
) -> DataFrame:
    """Parse laptop sheet rows into records. Untagged laptops are dropped unless delivered."""
    fields = [
        name
        for name in LAPTOPS.names
        if name not in (*POSITION_COLUMNS, "lifecycle_stage")
    ]
    records = read_fields(rows, sheets, fields)
    valid_df = records.filter(
        (F.col("kind") == DELIVERED) | F.col("asset_tag").isNotNull()
    )
    return valid_df.withColumns(_typed_laptop_fields()).select(*LAPTOPS.names)


def build_laptop_register(
    rows: DataFrame, sheets: Mapping[str, SheetLayout] = LAPTOP_SHEETS
) -> DataFrame:
    """Deduplicate ``parse_laptops`` by asset tag and serial number, keeping the first record."""
    sheet_rank = lookup_label(
        "sheet", {name: index for index, name in enumerate(sheets)}
    )
    records = parse_laptops(rows, sheets).withColumn("rank", sheet_rank)
    register = first_row_per_key(
        records, ["asset_tag", "serial_number"], ["rank", "workbook", "row_no"]
    )
    return register.select(*_nullify_null_strings(LAPTOPS))


def parse_other_assets(
    rows: DataFrame, sheets: Mapping[str, SheetLayout] = OTHER_SHEETS
) -> DataFrame:
    """Parse the server, network and other equipment sheets into one record per row."""
    fields = [name for name in OTHER_ASSETS.names if name not in POSITION_COLUMNS]
    records = read_fields(rows, sheets, fields)
    with_type = records.withColumn("asset_type", F.coalesce("asset_type", "kind"))
    return with_type.select(*_nullify_null_strings(OTHER_ASSETS))


def read_fields(
    rows: DataFrame, sheets: Mapping[str, SheetLayout], fields: list[str]
) -> DataFrame:
    """Return the given sheets' data rows, with their layout's ``kind`` and the fields as strings.

    A sheet's first row is its header. Each field takes the first non-missing cell under its
    accepted headers, by priority and then from left to right. Headers are resolved to column
    positions once per sheet.
    """
    join_keys = ["workbook", "sheet", "block"]
    rows = (
        rows.filter(F.col("sheet").isin(*sheets))
        .withColumn("block", F.shiftright("row_no", _BLOCK_BITS))
        # The join below implies this filter. Making it explicit lets both sides share one scan.
        .filter(" AND ".join(f"{name} IS NOT NULL" for name in (*join_keys, "row_no")))
        .repartition(*join_keys)
    )
    headers = rows.groupBy("workbook", "sheet").agg(
        F.min("row_no").alias("header_row_no"),
        F.min_by("cells", "row_no").alias("header"),
        F.collect_set("block").alias("blocks"),
    )
    layouts = headers.select(
        "workbook",
        "sheet",
        "header_row_no",
        F.transform("header", lambda cell: F.lower(stripped(cell))).alias("header"),
        "blocks",
    ).withColumn("block", F.explode_outer("blocks"))
    layouts = layouts.withColumn("positions", _resolve_column_positions(sheets, fields))
    data_rows = rows.join(layouts, join_keys).filter("row_no > header_row_no")
    return data_rows.select(
        *POSITION_COLUMNS,
        lookup_label(
            "sheet", {name: layout.kind for name, layout in sheets.items()}
        ).alias("kind"),
        *(_first_valid_cell(index).alias(name) for index, name in enumerate(fields)),
    )


def _resolve_column_positions(
    sheets: Mapping[str, SheetLayout], fields: list[str]
) -> Column:
    """Return each field's column positions in ``header``, in priority order."""
    accepted_headers = {
        name: [
            [header.lower() for header in layout.headers.get(field, ())]
            for field in fields
        ]
        for name, layout in sheets.items()
    }
    headers_by_sheet = F.from_json(
        F.lit(json.dumps(accepted_headers)), "map<string,array<array<string>>>"
    )

    def find_positions(name: Column) -> Column:
        return F.array_compact(
            F.transform("header", lambda cell, pos: F.when(cell == name, pos))
        )

    return F.transform(
        headers_by_sheet[F.col("sheet")],
        lambda names: F.flatten(F.transform(names, find_positions)),
    )


@cache
def _first_valid_cell(field_index: int) -> Column:
    cells = F.transform(
        F.col("positions")[field_index], lambda pos: stripped(F.get("cells", pos))
    )
    return find_first(cells, lambda cell: ~isin_ignore_case(cell, *NULL_PLACEHOLDERS))


@cache
def _typed_laptop_fields() -> dict[str, Column]:
    stage = F.col("kind")
    raw_status = F.lower("status")
    stock_status = (
        F.when(raw_status.contains("not"), "Stock Not Ready")
        .when(raw_status.contains("ready"), "Stock Ready")
        .otherwise("Stock")
    )
    status = (
        F.when(stage == DELIVERED, F.coalesce("status", F.lit("On Hand")))
        .when(stage == STOCK, stock_status)
        .when(stage == MAINTENANCE, "Under Maintenance")
        .otherwise(stage)
    )
    year = F.substring("production_year", 1, 4).try_cast("int")
    date_columns = ("purchase_date", "delivery_date", "warranty_expiry")
    return {
        "lifecycle_stage": stage,
        "status": status,
        "production_year": F.when(year.between(*PRODUCTION_YEAR_RANGE), year),
        **{name: from_sheet_date(F.col(name)) for name in date_columns},
    }


@cache
def _nullify_null_strings(table: Table) -> list[Column]:
    """Return the table's columns, converting the string "null" to null in data fields."""
    return [
        (
            F.when(F.lower(name) != "null", F.col(name)).alias(name)
            if dtype == "string" and name not in POSITION_COLUMNS
            else F.col(name)
        )
        for name, dtype in table.types.items()
    ]
