"""Locate and parse the tables in security console threat reports, whatever their layout.

The input has one row per report, from ``xml_reports.parse_reports``. Sheets, headers and columns
are all resolved within that row, so parsing needs no shuffle and works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.arrays import find_first
from opslake.functions.numbers import coalesce_zero
from opslake.functions.spreadsheet_xml import filled_rows
from opslake.functions.text import contains_any, isin_ignore_case, coalesce_empty
from opslake.functions.times import from_report_time, utc_date
from opslake.operators.frames import count_by, named, with_computed_once
from opslake.operators.rejects import mark_rejected

REPORT_ORDER = ("report_id", "row_no")

# Sheet role -> (expected sheet name, 1-based fallback position if no sheet has that name).
SHEET_ROLES = {"summary": ("Summary", 1), "details": ("Details", 2)}

# Keywords that identify a header row (by its first cell or by any cell) or a title row.
HEADER_FIRST_CELLS = (
    "account",
    "device",
    "host",
    "computer",
    "virtual administration server",
)
HEADER_CELLS = ("device", "account")
TITLE_WORDS = ("kaspersky", "report", "period")

# Header substrings that identify each field's column, in priority order.
SUMMARY_HEADERS = {
    "account": ("account", "device", "host"),
    "dangerous_objects": ("dangerous",),
    "devices_infected": ("devices infected",),
    "groups_infected": ("groups",),
    "threats_detected": ("threats",),
    "first_blocked_at": ("first",),
    "last_blocked_at": ("last",),
}
DETAILS_HEADERS = {
    "account": ("account",),
    "group_name": ("group",),
    "device_name": ("device", "host", "computer"),
    "detected_at": ("detected at", "detect"),
    "detected_object": ("detected object", "object name"),
    "file_path": ("path",),
    "object_type": ("object type", "type"),
    "action_detail": ("action",),
    "application": ("application",),
    "version_number": ("version",),
    "last_visible": ("last visible",),
    "last_connected_to_srv": ("last connected",),
    "ip_address": ("ip address",),
    "open_alert": ("open alert", "alert"),
    "ipv6_address": ("ipv6",),
}


def detect_report_headers(reports: DataFrame) -> DataFrame:
    """Return the header row of each summary and details sheet, and the rule that detected it."""
    role_sheets = [
        F.struct(
            F.lit(role).alias("sheet_role"), _find_sheet_by_role(role).alias("sheet")
        )
        for role in SHEET_ROLES
    ]
    sheets = _with_header(reports.select("report_id", F.inline(F.array(*role_sheets))))
    return sheets.filter(F.col("header").isNotNull()).select(
        "report_id", "sheet_role", "sheet.sheet_no", "header.*"
    )


def extract_summary_records(reports: DataFrame) -> DataFrame:
    """Extract the console's counts per account or device. Reports with none are rejected."""
    return _extract_records(
        reports, "summary", SUMMARY_HEADERS, _summary_columns(), F.lit(1)
    )


def extract_detection_records(reports: DataFrame) -> DataFrame:
    """Extract one row per detection. Reports with none are rejected.

    If the layout has no account column, the account falls back to the device name.
    """
    device_index = _column_index("device_name")
    return _extract_records(
        reports, "details", DETAILS_HEADERS, _detection_columns(), device_index
    )


def threat_timeline(events: DataFrame) -> DataFrame:
    """Count stored detections by UTC date."""
    dated_events = events.filter(F.col("detected_at").isNotNull())
    return count_by(
        dated_events,
        [utc_date("detected_at").alias("detection_date")],
        "detection_count",
    )


def _extract_records(
    reports: DataFrame,
    role: str,
    headers: Mapping[str, tuple[str, ...]],
    columns: list[Column],
    fallback_account_index: Column,
) -> DataFrame:
    sheets = _with_header(reports.withColumn("sheet", _find_sheet_by_role(role)))
    sheets = with_computed_once(
        sheets, "positions", _resolve_column_indexes(tuple(headers.items()))
    )
    account_index = F.coalesce(_column_index("account"), fallback_account_index)

    def is_data_row(row: Column) -> Column:
        has_account = F.try_element_at(row["cells"], account_index).isNotNull()
        return (row["row_no"] > F.col("header.header_row_no")) & has_account

    sheets = with_computed_once(sheets, "records", F.filter("rows", is_data_row))
    sheets = mark_rejected(sheets, F.get("records", 0).isNull(), "no_records")
    records = sheets.select(
        "report_id", "reason", "payload", "positions", F.inline_outer("records")
    )
    account = F.try_element_at("cells", account_index)
    username = F.lower(F.substr(account, F.instr(account, "\\") + 1))
    return records.select(
        *REPORT_ORDER,
        account.alias("account"),
        username.alias("username"),
        *columns,
        "reason",
        "payload",
    )


def _find_sheet_by_role(role: str) -> Column:
    name, position = SHEET_ROLES[role]
    matching_sheets = F.filter("sheets", lambda sheet: sheet["sheet"] == name)
    return F.coalesce(
        F.try_element_at(matching_sheets, F.lit(-1)), F.get("sheets", position - 1)
    )


def _with_header(sheets: DataFrame) -> DataFrame:
    sheets = with_computed_once(sheets, "rows", filled_rows("sheet.content"))
    return with_computed_once(sheets, "header", _detect_header())


@cache
def _detect_header() -> Column:
    def has_keyword(row: Column) -> Column:
        any_cell_matches = F.exists(
            row["cells"], lambda cell: isin_ignore_case(cell, *HEADER_CELLS)
        )
        return (
            isin_ignore_case(F.get(row["cells"], 0), *HEADER_FIRST_CELLS)
            | any_cell_matches
        )

    def has_header_shape(row: Column) -> Column:
        values = F.array_compact(row["cells"])
        return (F.size(values) >= 3) & ~contains_any(
            F.lower(F.get(values, 0)), TITLE_WORDS
        )

    def first_row_as_header(rows: Column, rule: str) -> Column:
        def to_header(row: Column) -> Column:
            return F.struct(
                row["row_no"].alias("header_row_no"),
                F.lit(rule).alias("found_by"),
                F.transform(
                    row["cells"], lambda cell: F.lower(coalesce_empty(cell))
                ).alias("headers"),
            )

        return F.get(F.transform(F.slice(rows, 1, 1), to_header), 0)

    return F.coalesce(
        first_row_as_header(F.filter("rows", has_keyword), "keyword"),
        first_row_as_header(F.filter("rows", has_header_shape), "shape"),
        first_row_as_header(F.col("rows"), "first_row"),
    )


@cache
def _resolve_column_indexes(headers: tuple[tuple[str, tuple[str, ...]], ...]) -> Column:
    """Return a struct with each field's 1-based column index.

    The highest-priority keyword with a match is used, and ties go to the leftmost column.
    """

    def find_keyword_index(keyword: Column) -> Column:
        return F.array_position(
            F.transform("header.headers", lambda h: h.contains(keyword)), True
        )

    def resolve_index(keywords: tuple[str, ...]) -> Column:
        candidates = F.transform(F.lit(list(keywords)), find_keyword_index)
        return find_first(candidates, lambda index: index > 0).cast("int")

    return F.struct(
        *(resolve_index(keywords).alias(name) for name, keywords in headers)
    )


def _column_index(field: str) -> Column:
    return F.col(f"positions.{field}")


def _cell_value(field: str) -> Column:
    return F.try_element_at("cells", _column_index(field))


@cache
def _summary_columns() -> list[Column]:
    def parse_count(field: str, missing_column_default: int = 0) -> Column:
        value = coalesce_zero(_cell_value(field).try_cast("int"))
        return F.when(_column_index(field).isNull(), missing_column_default).otherwise(
            value
        )

    dangerous_objects = F.try_element_at(
        "cells", F.coalesce(_column_index("dangerous_objects"), F.lit(2))
    )
    columns = {
        "dangerous_objects": coalesce_zero(dangerous_objects.try_cast("int")),
        # Layouts without this column list one device per row.
        "devices_infected": parse_count("devices_infected", missing_column_default=1),
        "groups_infected": parse_count("groups_infected"),
        "threats_detected": parse_count("threats_detected"),
        "first_blocked_at": from_report_time(_cell_value("first_blocked_at")),
        "last_blocked_at": from_report_time(_cell_value("last_blocked_at")),
    }
    return named(columns)


@cache
def _detection_columns() -> list[Column]:
    columns = {
        field: _cell_value(field) for field in DETAILS_HEADERS if field != "account"
    }
    for field in ("detected_at", "last_visible", "last_connected_to_srv"):
        columns[field] = from_report_time(columns[field])
    return named(columns)
