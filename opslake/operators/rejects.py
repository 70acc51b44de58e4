"""Mark invalid input rows as rejected so they can be quarantined instead of dropped.

A rejected row has a non-null ``reason`` and may hold the offending text in ``payload``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.json_fields import to_json_object


def mark_rejected(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark rows that match the condition as rejected, preserving any existing rejection reason."""
    existing_reason = [F.col("reason")] if "reason" in df.columns else []
    return df.withColumn(
        "reason", F.coalesce(*existing_reason, F.when(condition, reason))
    )


def filter_valid(df: DataFrame) -> DataFrame:
    """Return the rows that have not been rejected."""
    return df.filter(F.col("reason").isNull()) if "reason" in df.columns else df


def filter_rejected(df: DataFrame) -> DataFrame:
    """Return the rejected rows."""
    return df.filter(F.col("reason").isNotNull())


def build_quarantine_records(df: DataFrame, origin_cols: Sequence[str]) -> DataFrame:
    """Return rejected rows with their source location (``origin_cols``) serialized as JSON."""
    payload = (
        F.col("payload") if "payload" in df.columns else F.lit(None).cast("string")
    )
    return filter_rejected(df).select(
        to_json_object(*origin_cols).alias("origin"), "reason", payload.alias("payload")
    )
