"""Graph traversal by iterative joins, for hierarchies of any depth that may contain cycles.

Periodic checkpoints truncate the query plan and avoid recomputing earlier iterations when an
executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from opslake.operators import joins
from opslake.operators.frames import named, union_all
from opslake.session import reliable_checkpoint

_LEVELS_PER_CHECKPOINT = 4
_LEVELS_PER_STAGE = 8
_BROADCAST_BYTES = 8 << 20


def shortest_paths(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Return every ``target`` reachable from each ``source``, with its minimum ``depth``.

    Runs a breadth-first search from all nodes, or only from the given ``sources``. A node on a
    cycle reaches itself. Each iteration extends only the frontier (the pairs found by the previous
    iteration) by one edge, so a pair is joined to its target's edges exactly once, regardless of
    branches and cycles. Small edge sets are broadcast to avoid a shuffle per iteration; larger ones
    use a shuffle join. Edges with a null endpoint are ignored.
    """
    edge_cols = ["source", "target"]
    edges = edges.select(*edge_cols).dropna().distinct()
    edges, metrics = _checkpoint_with_metrics(
        edges, size=F.sum(F.octet_length(F.to_json(F.struct(*edge_cols))))
    )
    expand = (
        _expand_paths_locally
        if (metrics["size"] or 0) <= _BROADCAST_BYTES
        else _expand_paths_with_shuffle
    )
    steps = edges.toDF("via", "next")

    seed_edges = (
        edges
        if sources is None
        else joins.semi_join(edges, "source", sources, "source")
    )
    paths = seed_edges.selectExpr(*edge_cols, "1 AS depth", "true AS new")
    while True:
        paths, metrics = _checkpoint_with_metrics(
            expand(paths, steps), found=F.count_if("new")
        )
        if not metrics["found"]:
            return paths.drop("new")


def _expand_paths_locally(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """Expand paths by several levels within one stage, using broadcast joins.

    Partitioning by source is safe because a source has at most as many paths as there are edges.
    """
    paths = paths.repartition("source")
    steps = F.broadcast(steps)
    stack_expr = (
        "stack(2, target, depth, false, next, depth + 1, true) AS (target, depth, new)"
    )
    for _ in range(_LEVELS_PER_STAGE):
        joined = paths.join(steps, F.expr("new AND target = via"), "left")
        paths = _deduplicate_paths(
            joined.selectExpr("source", stack_expr).filter("target IS NOT NULL")
        )
    return paths


def _expand_paths_with_shuffle(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """Expand paths by several levels, joining only the frontier (``new`` paths) to the edges."""
    for level in range(_LEVELS_PER_CHECKPOINT):
        # A lazy checkpoint truncates the plan. Only the last one in a chain is ever written.
        known_paths = paths.checkpoint(eager=False) if level else paths
        paths = _deduplicate_paths(
            known_paths.filter("new")
            .join(steps, F.expr("target = via"))
            .selectExpr("source", "next AS target", "depth + 1 AS depth", "new")
            .union(known_paths.selectExpr("source", "target", "depth", "false"))
        )
    return paths


def _deduplicate_paths(paths: DataFrame) -> DataFrame:
    """Keep the shortest path per (source, target) pair, marked ``new`` only if not seen before."""
    return paths.groupBy("source", "target").agg(
        F.expr("min(depth) AS depth"), F.expr("every(new) AS new")
    )


def find_roots(nodes: DataFrame) -> DataFrame:
    """Find the root of each ``node``, given its ``parent`` (another node, or null for a root).

    Returns each ``node`` with its ``root``, ``depth`` and number of ``descendants``. These three
    are null for a node whose parent chain leads into a cycle.

    Uses pointer jumping: each unresolved node points to the ancestor ``stride`` edges above it. In
    each iteration it adds its subtree count so far to that ancestor's and copies the ancestor's
    pointer, so a chain of a thousand edges takes ten iterations. The full set of (node, ancestor)
    pairs is never materialised.
    """
    is_root = F.col("parent").isNull()
    state = nodes.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.when(is_root, F.col("node")).alias("root"),
        F.when(is_root, 0).otherwise(1).alias("depth"),
        F.lit(1).cast("bigint").alias("tree_size"),
    )
    is_resolved = F.col("root").isNotNull()
    stride = 1
    while True:
        state, metrics = _checkpoint_with_metrics(
            state,
            deepest=F.max(F.when(is_resolved, F.col("depth"))),
            climbing=F.count("ancestor"),
        )
        # Depths are contiguous: if no node resolved at depth stride - 1, there are no deeper ones.
        if not metrics["climbing"] or metrics["deepest"] != stride - 1:
            break
        state = _pointer_jump(state)
        stride *= 2
    return state.select(
        "node",
        "root",
        F.when(is_resolved, F.col("depth")).alias("depth"),
        F.when(is_resolved, F.col("tree_size") - 1).alias("descendants"),
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    unresolved = state.filter(F.col("ancestor").isNotNull())
    ancestors = state.select(
        F.struct("node", "ancestor", "root", "depth").alias("above")
    )
    advanced = joins.inner_join(unresolved, "ancestor", ancestors, "above.node").select(
        "node",
        "above.ancestor",
        "above.root",
        (F.col("depth") + F.col("above.depth")).alias("depth"),
        "tree_size",
    )
    propagated_sizes = unresolved.select(F.col("ancestor").alias("node"), "tree_size")
    return (
        union_all(
            [state.filter(F.col("ancestor").isNull()), advanced, propagated_sizes]
        )
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("ancestor", "root", "depth")),
            F.sum("tree_size").alias("tree_size"),
        )
    )


def _checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and collect the given metrics in the same pass."""
    observation = Observation()
    return (
        reliable_checkpoint(rows.observe(observation, *named(metrics))),
        observation.get,
    )
