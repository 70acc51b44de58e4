"""Explode landed API response pages into one row per record."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.json_fields import allow_duplicate_keys, parse_json_strict
from opslake.operators.frames import with_parsed_json

# Records are applied in page arrival order, then by position within the page.
PAGE_ORDER = ("page_id", "record_no")


def extract_odata_records(
    pages: DataFrame, entity: str, *, keep_raw: bool = False
) -> DataFrame:
    """Extract one entity's records from OData responses. See ``extract_page_records``."""
    return extract_page_records(
        pages.filter(F.col("entity") == entity), "value", keep_raw=keep_raw
    )


def extract_helpdesk_records(pages: DataFrame, *, keep_raw: bool = False) -> DataFrame:
    """Extract tickets from helpdesk responses. See ``extract_page_records``."""
    return extract_page_records(pages, "requests", keep_raw=keep_raw)


def extract_rpc_records(pages: DataFrame, method: str) -> DataFrame:
    """Extract one method's records from JSON-RPC responses. See ``extract_page_records``."""
    return extract_page_records(
        pages.filter(F.col("rpc_method") == method), "result", error_voids=True
    )


def extract_page_records(
    pages: DataFrame, member: str, *, keep_raw: bool = False, error_voids: bool = False
) -> DataFrame:
    """Explode the JSON array stored under ``member`` in each page's ``body``.

    Each record yields a row with its page's ``page_id`` and ``fetched_at``, a 1-based
    ``record_no`` and the parsed ``record``. A page with malformed or truncated JSON, or without
    the array, yields a single rejected row instead.

    Args:
        pages: Landed API responses.
        member: The JSON key of the record array.
        keep_raw: Populate ``raw`` with each record's JSON text, at the cost of a second parse.
        error_voids: Reject a page with an ``error`` member even if it contains the array.
    """
    allow_duplicate_keys(pages.sparkSession)
    parsed = with_parsed_json(pages, "page", _parse_body(member))
    page_items = parsed.select(*_page_columns(member, keep_raw, error_voids))
    return (
        page_items.selectExpr("*", "posexplode_outer(items) AS (index, item)")
        .filter("index IS NOT NULL OR reason IS NOT NULL")
        .selectExpr(
            "page_id",
            "index + 1 AS record_no",
            "fetched_at",
            "item.record",
            "item.raw",
            "reason",
            "coalesce(refused_body, to_json(item.record)) AS payload",
        )
    )


@cache
def _parse_body(member: str) -> Column:
    return parse_json_strict(F.col("body"), f"{member}:array<variant>,error:variant")


@cache
def _page_columns(member: str, keep_raw: bool, error_voids: bool) -> list[Column]:
    page = F.col("page")
    is_error_page = page[member].isNull()
    if error_voids:
        is_error_page |= page["error"].isNotNull()
    reason = F.when(page.isNull(), "unreadable_page").when(is_error_page, "error_page")
    raw_records = F.array().cast("array<string>")
    if keep_raw:
        raw_records = F.from_json("body", f"{member} array<string>")[member]
    items = F.arrays_zip(page[member], raw_records).cast(
        "array<struct<record:variant,raw:string>>"
    )
    return [
        F.col("page_id"),
        F.col("fetched_at"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.col("body")).alias("refused_body"),
        F.when(reason.isNull(), items).alias("items"),
    ]
