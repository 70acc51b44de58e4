"""Skew-resistant equi-joins.

A single hot key, such as a flapping trigger, a shared mailbox or the most common licence, can
account for a third of a table. Two techniques keep such a key from ending up in a single task:

* The lookup side is first aggregated to one row per key, with partial aggregation before the
  shuffle.
* Adaptive query execution (AQE) splits the other side's skewed partitions. It can do so only when
  both sides read directly from a shuffle, which is not the case when the join reuses the
  aggregate's partitioning. Joining on the key *and its hash* prevents that reuse. It also gives
  Spark the actual size of the aggregated side, which it broadcasts if it is small enough.

None of these joins forces a broadcast. Null keys never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.operators.frames import named

JOIN_KEY = "_key"
_KEY_HASH = "_key_hash"


def _to_column(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def build_lookup(
    rows: DataFrame, key: Column | str, /, **aggregates: Column
) -> DataFrame:
    """Build a lookup table for ``join_lookup`` with one row per key and the given aggregates."""
    if not aggregates:
        return rows.select(_to_column(key).alias(JOIN_KEY)).distinct()
    return rows.groupBy(_to_column(key).alias(JOIN_KEY)).agg(*named(aggregates))


def join_lookup(
    rows: DataFrame, key: Column | str, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``rows`` on ``key`` to a lookup table created by ``build_lookup``."""
    key = _to_column(key)
    left = rows.withColumns({JOIN_KEY: key, _KEY_HASH: F.xxhash64(key)})
    right = lookup.withColumn(_KEY_HASH, F.xxhash64(JOIN_KEY))
    return left.join(right, [_KEY_HASH, JOIN_KEY], how).drop(_KEY_HASH, JOIN_KEY)


def semi_join(
    rows: DataFrame, key: Column | str, other: DataFrame, other_key: Column | str
) -> DataFrame:
    """Return the rows whose key has a match in ``other``."""
    return join_lookup(rows, key, build_lookup(other, other_key), "left_semi")


def anti_join(
    rows: DataFrame, key: Column | str, other: DataFrame, other_key: Column | str
) -> DataFrame:
    """Return the rows whose key has no match in ``other``."""
    return join_lookup(rows, key, build_lookup(other, other_key), "left_anti")


def inner_join(
    rows: DataFrame, key: Column | str, other: DataFrame, other_key: Column | str
) -> DataFrame:
    """Inner join ``rows`` to ``other``. AQE can split skewed partitions on either side."""
    return join_lookup(
        rows, key, other.withColumn(JOIN_KEY, _to_column(other_key)), "inner"
    )


def left_outer_join(
    rows: DataFrame, key: Column | str, other: DataFrame, other_key: Column | str
) -> DataFrame:
    """Left outer join ``rows`` to ``other``, allowing duplicate keys on both sides.

    Spark never splits skewed partitions on the right side of a left outer join, so this unions an
    inner join for the matched rows with an anti join for the unmatched rows.
    """
    return inner_join(rows, key, other, other_key).unionByName(
        anti_join(rows, key, other, other_key), allowMissingColumns=True
    )
