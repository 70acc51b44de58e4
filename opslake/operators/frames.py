"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.tables import parse_column_types


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_aggregates(dfs: Iterable[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Combine aggregates with different columns into one row for each value of ``by``."""
    combined = union_all(dfs)
    return combined.groupBy(*by).agg(
        *(F.max(c).alias(c) for c in combined.columns if c not in by)
    )


def count_by(df: DataFrame, by: Sequence[Column | str], count_column: str) -> DataFrame:
    """Count the rows for each value of ``by`` and store the result in ``count_column``."""
    return df.groupBy(*by).agg(F.count("*").alias(count_column))


def row_counts(dfs: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per DataFrame with its name and ``row_count``."""
    return union_all(
        df.agg(F.lit(name).alias(name_column), F.count("*").alias("row_count"))
        for name, df in dfs.items()
    )


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, so that it is evaluated exactly once.

    Predicate pushdown inlines a projected column's expression into every pushed-down filter.
    Generator output is not inlined, so the expression is wrapped in ``explode``.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def with_parsed_json(df: DataFrame, name: str, document: Column) -> DataFrame:
    """Add a parsed JSON column like ``with_computed_once``, keeping Spark's size estimate accurate.

    The estimate grows with a projected column but not with a generated one, and shrinks when either
    is dropped. A variant counts as 2 KB, so generating one would make the fields extracted from it
    appear a hundred times smaller than their source files, and Spark would broadcast them.
    """
    # Use an outer generator so Spark does not infer a filter that would parse the document again.
    return df.withColumn(name, F.array(document)).withColumn(
        name, F.explode_outer(name)
    )


def create_literal_df(
    spark: SparkSession, schema: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few status records without starting a Python worker."""
    column_types = parse_column_types(schema)
    structs = [
        F.struct(
            *(
                F.lit(row.get(name)).cast(dtype).alias(name)
                for name, dtype in column_types.items()
            )
        )
        for row in rows
    ]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
