"""Parse SpreadsheetML documents into sheets, rows and cells with Spark's XML parser."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from opslake.functions.arrays import bind_once
from opslake.functions.text import stripped

_CELL_SCHEMA = "struct<_Index:string,Data:string>"
_SHEET_SCHEMA = (
    f"struct<_Name:string,Table:struct<Row:array<struct<Cell:array<{_CELL_SCHEMA}>>>>>"
)
_WORKBOOK_SCHEMA = f"Worksheet array<{_SHEET_SCHEMA}>, corrupt string"
_XML_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Inline formatting tags that may appear in a cell's text.
_STYLE_TAG_PATTERN = r"</?(?:html:)?(?:B|I|U|S|Sub|Sup|Font|Span)(?:\s[^<>]*)?/?>"
# CDATA sections, comments and processing instructions, where style tags are literal text.
_VERBATIM_SECTION_PATTERN = (
    r"<!\[CDATA\[.*?(?:\]\]>|\z)|<!--.*?(?:-->|\z)|<\?.*?(?:\?>|\z)"
)
# Spark's parser stops at the closing tag, so invalid trailing content needs its own check.
# Only comments, processing instructions and whitespace may follow.
_TRAILING_CONTENT_PATTERN = (
    r"(?s)</(?:\w+:)?Workbook\s*>(?:\s+|<!--.*?-->|<\?.*?\?>)*+."
)

# Maximum number of columns per worksheet in the file format.
_MAX_COLUMN_INDEX = 16_384


@cache
def sheets_of(document: str) -> Column:
    """Parse a column of XML documents into arrays of sheets. Malformed documents return null.

    A document with an out-of-range cell index also returns null.

    Each sheet has a 1-based ``sheet_no``, its name as ``sheet``, and ``content`` to pass to
    ``filled_rows``.
    """
    raw_xml = F.col(document)
    without_bom = F.when(
        raw_xml.startswith(_BYTE_ORDER_MARK), F.substr(raw_xml, F.lit(2))
    ).otherwise(raw_xml)
    unstyled_xml = F.regexp_replace(
        without_bom,
        f"(?s)(?=<)(?:({_VERBATIM_SECTION_PATTERN})|{_STYLE_TAG_PATTERN})",
        "$1",
    )

    def to_sheet_struct(sheet: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("sheet_no"),
            sheet["_Name"].alias("sheet"),
            sheet["Table"]["Row"].alias("content"),
        )

    def extract_sheets(workbook: Column) -> Column:
        has_invalid_index = F.exists(
            workbook["Worksheet"], _has_invalid_cell_index
        ).eqNullSafe(True)
        is_valid = workbook["corrupt"].isNull() & ~has_invalid_index
        return F.when(is_valid, F.transform(workbook["Worksheet"], to_sheet_struct))

    def parse_workbook(xml: Column) -> Column:
        # Stripping style tags can hide mismatched tags, so validate the styled original as well.
        parsed_original = F.from_xml(
            without_bom, "_unread string, corrupt string", _XML_OPTIONS
        )
        is_original_valid = (xml == without_bom) | parsed_original["corrupt"].isNull()
        return F.when(
            is_original_valid,
            bind_once(F.from_xml(xml, _WORKBOOK_SCHEMA, _XML_OPTIONS), extract_sheets),
        )

    return F.when(
        ~raw_xml.rlike(_TRAILING_CONTENT_PATTERN),
        bind_once(unstyled_xml, parse_workbook),
    )


def _has_invalid_cell_index(sheet: Column) -> Column:
    def is_out_of_range(cell: Column) -> Column:
        return ~cell["_Index"].try_cast("double").between(1, _MAX_COLUMN_INDEX)

    return F.exists(
        sheet["Table"]["Row"], lambda row: F.exists(row["Cell"], is_out_of_range)
    )


@cache
def filled_rows(content: str) -> Column:
    """Return the non-empty rows of a sheet's content as structs of ``row_no`` and ``cells``."""
    rows = F.transform(
        content,
        lambda row, index: F.struct(
            (index + 1).alias("row_no"), _to_dense_row(row["Cell"]).alias("cells")
        ),
    )
    return F.filter(rows, lambda row: row["cells"].isNotNull())


def _to_dense_row(cells: Column) -> Column:
    """Return a row's values from column 1 to its last non-empty cell, or null for an empty row."""

    def extract_value(cell: Column) -> Column:
        text = stripped(cell["Data"])
        return F.when(text != "", text)

    def append_column_index(acc: Column, cell: Column) -> Column:
        explicit_index = cell["_Index"].try_cast("int")
        next_index = F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + 1
        return F.concat(acc, F.array(F.coalesce(explicit_index, next_index)))

    def densify(indices: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.array_max(indices)),
            lambda index: F.get(
                cells, F.array_position(indices, index).cast("int") - 1
            ),
        )

    def trim_trailing_nulls(values: Column) -> Column:
        non_null_indices = F.transform(
            values, lambda text, index: F.when(text.isNotNull(), index + 1)
        )
        return F.slice(values, 1, F.array_max(non_null_indices))

    has_explicit_index = F.exists(cells, lambda cell: cell["_Index"].isNotNull())
    column_indices = F.aggregate(
        cells, F.array().cast("array<int>"), append_column_index
    )
    dense_cells = F.when(
        has_explicit_index, bind_once(column_indices, densify)
    ).otherwise(cells)
    return bind_once(F.transform(dense_cells, extract_value), trim_trailing_nulls)
