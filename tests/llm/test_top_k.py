"""Compare exact top-k search against brute-force scoring of every candidate."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslake.llm import top_k as search_module
from opslake.llm.top_k import BlockIndex, quantize, top_k

SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        others = (pair for pair in candidates if pair[0] != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in others
        )
        for rank, (negated_score, vec_id) in enumerate(scores[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def run_top_k(spark, queries, candidates, k, **options):
    dfs = (spark.createDataFrame(rows, SCHEMA) for rows in (queries, candidates))
    return sorted(map(tuple, top_k(*dfs, k, **options).collect()))


@pytest.mark.parametrize("largest", [1, 10**4, 10**9])
def test_ranking_matches_reference_across_shards_and_groups(spark, largest):
    rng = random.Random(largest)
    ids = rng.sample(range(-500, 500), 400)
    rows = [
        (vec_id, [rng.randint(-largest, largest) for _ in range(4)]) for vec_id in ids
    ]
    result = run_top_k(
        spark, rows[:90], rows, 7, block_rows=4, shard_rows=200, group_rows=40
    )
    assert result == list(reference_top_k(rows[:90], rows, 7))


def test_prunes_blocks_with_upper_bound_below_kth_score():
    rng = np.random.default_rng(1)
    centroids = np.repeat(np.eye(32, dtype=int) * 50, 128, axis=0)
    vectors = centroids + rng.integers(-2, 3, (4096, 32))
    index = BlockIndex(vectors, 16, 32 * 52 * 52)
    queries = vectors[::200]
    query_indices, candidate_indices, _ = index.search(
        queries, 5, np.full(len(queries), -1)
    )
    expected = np.argsort(-(queries @ vectors.T), axis=1, kind="stable")[:, :5]
    assert (
        np.sort(candidate_indices.reshape(-1, 5)).tolist() == np.sort(expected).tolist()
    )
    assert query_indices.tolist() == np.repeat(range(len(queries)), 5).tolist()
    assert index.blocks_scored < 0.1 * len(queries) * 256


def test_ties_break_by_id(spark):
    rows = [(vec_id, [1, 1]) for vec_id in range(600)]
    assert run_top_k(spark, rows[1:2], rows, 3) == [
        (1, 1, 0, 2),
        (1, 2, 2, 2),
        (1, 3, 3, 2),
    ]


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [-1, -1, 9])]
    mixed_rows = [
        *valid_rows,
        (2, [3]),
        (2, [4]),
        (None, [9, 9]),
        (5, None),
        (6, [9, None]),
    ]
    assert run_top_k(spark, mixed_rows, mixed_rows, 20) == list(
        reference_top_k(valid_rows, valid_rows, 20)
    )
    assert (
        run_top_k(spark, mixed_rows, [], 20)
        == run_top_k(spark, [], mixed_rows, 20)
        == []
    )
    assert run_top_k(spark, valid_rows[:1], valid_rows[:1], 20) == []
    assert run_top_k(spark, valid_rows[:1], valid_rows[:1], 20, skip_own=False) == [
        (1, 1, 1, 5)
    ]
    assert run_top_k(spark, [(1, [2**62])], [(2, [8])], 1) == [(1, 1, 2, 2**63 - 1)]


def test_duplicate_ids_do_not_cause_shard_skew(spark, monkeypatch):
    original_search = search_module._search_shard

    def search_with_size_check(query_group, shard, *args):
        if max(len(query_group), len(shard)) > 2:
            raise ValueError("a row for each copy")
        return original_search(query_group, shard, *args)

    monkeypatch.setattr(search_module, "_search_shard", search_with_size_check)
    rows = [(1, [3]), *((2, [value]) for value in range(5, 2000))]
    assert run_top_k(spark, rows, rows, 5) == [(1, 1, 2, 15), (2, 1, 1, 15)]


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        [0.5, -0.001, 0.0155],
        [],
        None,
        [1.0, None],
        [math.nan],
        [1.0, -math.inf],
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    result = [row[0] for row in df.select(quantize(F.col("embedding"), 64)).collect()]
    assert result == [[32, -1, 0], [], None, None, None, None]
