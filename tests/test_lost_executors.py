"""Test that multi-step jobs return the same rows when executor state is lost between steps."""

import pytest

from opslake.operators import graphs
from opslake.plans import reports
from tests.losses import collect_with_executor_loss


def test_executor_loss_triggers_shuffle_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)

    def count_calls(batches):
        call_count.add(1)
        return batches

    df = (
        spark.range(4, numPartitions=1)
        .mapInArrow(count_calls, "id long")
        .repartition("id")
    )
    assert len(collect_with_executor_loss(spark, lambda: df)) == 4
    assert call_count.value == 2


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 0], ids=["in place", "by shuffles"]
)
def test_long_chain_is_fully_traversed_after_executor_loss(
    spark, broadcast_bytes, monkeypatch
):
    monkeypatch.setattr(graphs, "_BROADCAST_BYTES", broadcast_bytes)
    edges_df = spark.range(10).selectExpr("id AS source", "id + 1 AS target")
    paths = collect_with_executor_loss(spark, lambda: graphs.shortest_paths(edges_df))
    assert sorted(paths) == [(a, b, b - a) for a in range(11) for b in range(a + 1, 11)]


def test_manager_chains_are_unchanged_after_executor_loss(spark, small_feeds):
    actual = collect_with_executor_loss(
        spark, lambda: reports.manager_chains(spark, small_feeds)
    )
    assert sorted(actual) == sorted(
        reports.manager_chains(spark, small_feeds).collect()
    )
