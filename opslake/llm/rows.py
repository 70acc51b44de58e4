"""Row keys and collision-free helper column names for DataFrames with arbitrary IDs and schemas."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key that sorts by ID and distinguishes different rows sharing an ID."""
    columns = [F.col("`" + name.replace("`", "``") + "`") for name in content_columns]
    return F.struct(F.col(id_column).alias("id"), F.xxhash64(*columns).alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name.lower()}"
    while name in existing_names:
        name = f"_{name}"
    return name


def apply_preserving_columns(
    df: DataFrame,
    added_columns: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``operator`` and drop its ``added_columns``, preserving same-named input columns."""
    temp_names = {
        name: unique_column_name(df, name)
        for name in df.columns
        if name.lower() in added_columns
    }
    result = operator(df.withColumnsRenamed(temp_names)).drop(*added_columns)
    return result.withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )
