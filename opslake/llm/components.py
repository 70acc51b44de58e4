"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the component size, the edge count never increases, and
no node's adjacency list is collected in one place. Each iteration is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.operators import joins
from opslake.session import reliable_checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's ``root``, given edges from ``high`` to ``low``.

    The root is the smallest node in the component and has no row of its own.
    """
    edges = reliable_checkpoint(edges.distinct())
    while not _is_star_forest(edges):
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return joins.build_lookup(edges, "high", least=F.min("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if any."""
    joined = joins.join_lookup(edges, "low", _min_neighbours(edges))
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of them."""
    joined = joins.join_lookup(edges, "high", _min_neighbours(edges), "inner")
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        (F.max("is_high") & (F.count("*") > 1)).alias("inner")
    )
    return nodes.filter(F.col("inner")).count() == 0
