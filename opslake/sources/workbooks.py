"""Parsing of .xlsx workbooks into worksheet rows.

Spark has no reader for zipped XML, so this is the only step that runs Python on executors. It only
extracts cell text from the archive; header handling, cleaning and casting are left to Spark.
"""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "sheet": pa.string(),
        "sheet_no": pa.int32(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
        "reason": pa.string(),
        "payload": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000

# Maximum worksheet dimensions in the .xlsx format.
_LAST_ROW, _LAST_COLUMN = 1_048_576, 16_384

# Exceptions raised by the zip and XML readers for corrupt, encrypted or non-xlsx content.
_PARSE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def from_files(found: DataFrame) -> DataFrame:
    """Convert workbooks read as binary files to the ``asset_workbooks`` feed schema."""
    return found.select(
        F.col("path").alias("workbook"),
        F.col("modificationTime").alias("landed_at"),
        "content",
    )


def parse_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return one row per non-empty worksheet row, with ``cells`` starting at column A.

    Numbers and dates keep their raw stored text. A file that cannot be fully parsed produces a
    single rejected row and no partial data.
    """
    return workbooks.select("workbook", "content").mapInArrow(
        _parse_batches, from_arrow_schema(_ROW_SCHEMA)
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for name, content in zip(batch["workbook"], batch["content"])
        for row in _parse_workbook(name.as_py(), content.as_py())
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ROW_SCHEMA)


def _parse_workbook(workbook: str, content: bytes | None) -> list[dict]:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return [
                {"workbook": workbook, **row} for row in _iter_archive_rows(archive)
            ]
    except _PARSE_ERRORS as error:
        return [
            {
                "workbook": workbook,
                "reason": "unreadable_workbook",
                "payload": repr(error),
            }
        ]


def _iter_archive_rows(archive: zipfile.ZipFile) -> Iterator[dict]:
    parts_by_id, shared_strings = {}, []
    for relationship in _iter_elements(
        archive, "xl/_rels/workbook.xml.rels", "Relationship"
    ):
        part = posixpath.normpath(
            posixpath.join("/xl", relationship.attrib["Target"])
        ).lstrip("/")
        parts_by_id[relationship.attrib["Id"]] = part
        if relationship.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_string_text(item)
                for item in _iter_elements(archive, part, "si")
            ]

    for sheet_no, sheet in enumerate(
        _iter_elements(archive, "xl/workbook.xml", "sheet"), start=1
    ):
        attributes = {_local_name(name): value for name, value in sheet.attrib.items()}
        sheet_fields = {"sheet": attributes["name"], "sheet_no": sheet_no}
        row_no = 0
        for row in _iter_elements(archive, parts_by_id[attributes["id"]], "row"):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no <= _LAST_ROW:
                raise ValueError(f"row {row_no} lies outside the worksheet")
            if cells := _parse_cells(row, shared_strings):
                yield {**sheet_fields, "row_no": row_no, "cells": cells}


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements with the given tag from an archive part, clearing each after use."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _parse_cells(row: Element, shared_strings: list[str]) -> list[str | None]:
    text_by_column, column = {}, 0
    for cell in row:
        column = _column_number(cell.attrib["r"]) if "r" in cell.attrib else column + 1
        for child in cell:
            tag = _local_name(child.tag)
            if tag == "is":
                text_by_column[column] = _extract_string_text(child)
            elif tag == "v" and child.text:
                text_by_column[column] = (
                    shared_strings[int(child.text)]
                    if cell.get("t") == "s"
                    else child.text
                )
    width = max((column for column, text in text_by_column.items() if text), default=0)
    return [text_by_column.get(column) or None for column in range(1, width + 1)]


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 1 <= number <= _LAST_COLUMN:
        raise ValueError(f"cell {cell_ref} lies outside the worksheet")
    return number


def _extract_string_text(item: Element) -> str:
    """Return the plain text or the concatenated rich-text runs, ignoring phonetic hints."""
    fragments = []
    for child in item:
        tag = _local_name(child.tag)
        if tag == "t":
            fragments.append(child.text or "")
        elif tag == "r":
            fragments.append(_extract_string_text(child))
    return "".join(fragments)
