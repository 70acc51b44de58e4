"""Parsing of SpreadsheetML threat reports exported by the security console."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.spreadsheet_xml import filled_rows, sheets_of
from opslake.operators.frames import with_computed_once
from opslake.operators.rejects import mark_rejected

_REPORT_IDS_PER_SECOND = 2**30


def from_files(found: DataFrame) -> DataFrame:
    """Convert UTF-8 reports read as binary files to the ``threat_reports`` feed schema.

    ``report_id`` combines the file's modification time with a hash of its path, so it is
    deterministic across runs and newer files get higher IDs.
    """
    base_id = F.unix_seconds("modificationTime") * _REPORT_IDS_PER_SECOND
    return found.select(
        (base_id + F.pmod(F.xxhash64("path"), _REPORT_IDS_PER_SECOND)).alias(
            "report_id"
        ),
        F.col("modificationTime").alias("landed_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Return one row per report with its parsed ``sheets``, marking malformed ones as rejected."""
    parsed_df = with_computed_once(reports, "sheets", sheets_of("body"))
    is_malformed = F.col("sheets").isNull()
    payload = F.when(is_malformed, F.col("body")).alias("payload")
    return mark_rejected(
        parsed_df.select("report_id", "sheets", payload),
        is_malformed,
        "unreadable_report",
    )


def explode_report_rows(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed reports into one row per non-empty sheet row and one per rejected report."""
    sheets_df = parsed_df.select(
        "report_id", "reason", "payload", F.inline_outer("sheets")
    )
    rows_df = sheets_df.select("*", F.inline_outer(filled_rows("content"))).drop(
        "content"
    )
    return rows_df.filter("row_no IS NOT NULL OR reason IS NOT NULL")
