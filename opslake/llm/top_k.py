"""Exact top-k search by integer inner product, with block-max pruning (Mallia et al., 2024).

Candidates are sorted by id and split into blocks. Each block stores its vectors as a forward index,
along with the maximum of each term. Each component maps to two terms, its value for positive query
weights and its negation for negative ones, so the weighted sum of maxima is an upper bound on every
score in the block. A query scans blocks in descending order of bound, and stops at the first that
cannot beat its k-th result.

Both inputs may be large. Candidates are hash-partitioned into shards and queries into groups. Each
(group, shard) pair is searched in a task of bounded size, and only its top k results per query are
passed to the final merge.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_QUERIES_AT_ONCE = 64
_ROWS_PER_VISIT = 128


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    doubles = vector.cast("array<double>")
    all_finite = F.forall(doubles, lambda x: F.abs(x) < math.inf)
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own: bool = True,
    block_rows: int = 16,
    shard_rows: int = 16_384,
    group_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top k candidates as ``query_id``, 1-based ``rank``, id and ``score``.

    Ids and components are integers. Ties are broken by the smaller id, and ``skip_own`` excludes
    the candidate with the query's own id. A query with fewer than k candidates returns all of
    them, and a query with none produces no rows.

    Rows with a null id, vector or component are dropped. Ids are deduplicated, keeping the
    lexicographically smallest vector. Shorter vectors are zero-padded. Scores that overflow 64 bits
    are clamped.
    """
    if k < 1:
        raise ValueError("k must be 1 or more")
    query_df, candidate_df = (
        _prepare_vectors(df, id_column, vector_column) for df in (queries, candidates)
    )
    num_groups = max(1, math.ceil(queries.count() / group_rows))
    num_shards = max(1, math.ceil(candidates.count() / shard_rows))

    def bucket_and_replicate(
        rows: DataFrame,
        bucket_column: str,
        num_buckets: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        replica = F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit(num_replicas - 1))
        )
        bucket = F.pmod(F.xxhash64("id"), F.lit(num_buckets))
        return rows.select(
            "*", bucket.alias(bucket_column), replica.alias(replica_column)
        )

    shard_results = (
        bucket_and_replicate(query_df, "group", num_groups, "shard", num_shards)
        .groupBy("group", "shard")
        .cogroup(
            bucket_and_replicate(
                candidate_df, "shard", num_shards, "group", num_groups
            ).groupBy("group", "shard")
        )
        .applyInArrow(
            lambda group, shard: _search_shard(group, shard, k, skip_own, block_rows),
            "query_id bigint, id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    ranked = shard_results.select(
        "query_id", rank.alias("rank"), F.col("id").alias(id_column), "score"
    )
    return ranked.filter(F.col("rank") <= k)


class BlockIndex:
    """Block-max index of id-sorted vectors, for queries whose absolute scores stay below ``limit``.

    Results are encoded as sort keys that order by score, with ties going to the earlier position.
    Arithmetic uses the fastest dtype that is exact up to the limit.
    """

    def __init__(self, vectors: np.ndarray, block_rows: int, limit: int) -> None:
        self.size = len(vectors)
        self.blocks_scored = 0
        num_blocks = math.ceil(self.size / block_rows)
        self._span = num_blocks * block_rows
        self._nothing = -(limit + 1) * self._span
        self._key_type = np.int64 if -self._nothing < 2**53 else object
        self._number = np.float32 if limit < 2**24 else np.float64
        if self._key_type is object:
            self._number = object
        padded = np.pad(vectors, ((0, self._span - self.size), (0, 0)), "edge")
        self._forward = padded.astype(self._number).reshape(num_blocks, block_rows, -1)
        self._maxima = np.hstack(
            [self._forward.max(axis=1), -self._forward.min(axis=1)]
        )
        self._places = np.arange(self._span).reshape(num_blocks, block_rows)

    def search(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each result's query index, position and score, omitting ``excluded`` positions."""
        queries = queries.astype(self._number)
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        bounds = self._keys(weights @ self._maxima.T, self._places[:, 0])
        order = np.argsort(-bounds, axis=1)
        k = min(k, self.size)
        top_keys = np.full((len(queries), k), self._nothing, self._key_type)
        active = np.arange(len(queries))
        stride = max(1, _ROWS_PER_VISIT // self._places.shape[1])
        for step in range(0, order.shape[1], stride):
            active = active[bounds[active, order[active, step]] > top_keys[active, 0]]
            if not len(active):
                break
            blocks = order[active, step : step + stride]
            self.blocks_scored += blocks.size
            positions = self._places[blocks].reshape(len(active), -1)
            vectors = self._forward[blocks].reshape(*positions.shape, -1)
            keys = self._keys((vectors @ queries[active, :, None])[..., 0], positions)
            keys[(positions >= self.size) | (positions == excluded[active, None])] = (
                self._nothing
            )
            top_keys[active] = np.partition(
                np.hstack([top_keys[active], keys]), -k, axis=1
            )[:, -k:]
        query_idx, result_idx = np.nonzero(top_keys > self._nothing)
        keys = top_keys[query_idx, result_idx]
        return (
            query_idx,
            (self._span - 1 - keys % self._span).astype(np.int64),
            keys // self._span,
        )

    def _keys(self, scores: np.ndarray, places: np.ndarray) -> np.ndarray:
        return scores.astype(self._key_type) * self._span + (self._span - 1 - places)


def _prepare_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Deduplicate to one valid ``vector`` per ``id``, so that repeated ids cannot skew a task."""
    valid_df = rows.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.col(vector_column).cast("array<bigint>").alias("vector"),
    ).filter(F.isnotnull("id") & F.forall("vector", lambda x: x.isNotNull()))
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _to_matrix(rows: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and their vectors as a zero-padded matrix."""
    rows = rows.sort_by("id")
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(rows), width), np.int64)
    mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[mask] = vectors.flatten().to_numpy()
    return rows["id"].to_numpy(), matrix


def _search_shard(
    group: pa.Table, shard: pa.Table, k: int, skip_own: bool, block_rows: int
) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(group) and len(shard):
        vector_lengths = (
            table["vector"].combine_chunks().value_lengths() for table in (group, shard)
        )
        width = max(1, *(lengths.to_numpy().max() for lengths in vector_lengths))
        (query_ids, queries), (ids, vectors) = _to_matrix(group, width), _to_matrix(
            shard, width
        )
        max_abs = (
            max(int(matrix.max()), -int(matrix.min()), 1)
            for matrix in (queries, vectors)
        )
        index = BlockIndex(vectors, block_rows, int(width) * math.prod(max_abs))
        excluded = np.where(
            skip_own & np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
        )
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            query_idx, positions, scores = index.search(
                queries[batch], k, excluded[batch]
            )
            scores = scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
            results.append(
                np.stack([query_ids[batch][query_idx], ids[positions], scores])
            )
    return pa.table(list(np.hstack(results)), names=["query_id", "id", "score"])
