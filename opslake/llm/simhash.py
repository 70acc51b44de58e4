"""Near-duplicate detection using 64-bit SimHash fingerprints.

Distinct fingerprints are grouped into tiles, and exact Hamming distances are computed for each
tile pair using XOR and popcount. All fingerprints in a tile have the same popcount, so tile pairs
whose popcounts differ by more than the radius are skipped.

To avoid quadratic cost in the corpus size, tiles are built within buckets. The bits are split into
``radius + 2`` blocks. Fingerprints within the radius match on at least two blocks, so bucketing by
each block pair misses no edges. Fingerprints are deduplicated first, and a skewed bucket is split
into many tiles whose pairs are distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.components import connected_components
from opslake.llm.kernels import map_texts
from opslake.llm.rows import row_key, unique_column_name
from opslake.operators import joins
from opslake.session import reliable_checkpoint

_SEED = 42
_HASHES_AT_ONCE = 1 << 15
_LINKS_AT_ONCE = 1 << 20


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the text's SimHash as a signed 64-bit integer.

    The text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. Text with fewer than
    ``shingle_words`` words forms a single shingle. Null text or text with no words hashes to zero.
    """

    def hash_batch(texts: list[bytes]) -> pa.Array:
        return pa.array([_simhash(text, shingle_words) for text in texts], pa.int64())

    return map_texts(text, hash_batch, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    tile_size: int = 1024,
) -> DataFrame:
    """Return each row's ID, hexadecimal ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``radius``, and each connected
    component is labeled with its minimum ID. Null and empty texts have fingerprint zero, which is
    matched like any other. Duplicate rows are preserved. Rows with null IDs can connect other rows
    but never supply the label, so a component with only null IDs has a null ``component_id``.
    Empty input produces empty output.
    """
    fingerprints = reliable_checkpoint(
        docs.select(
            F.col(id_column).alias("id"),
            fingerprint(F.col(text_column), shingle_words).alias("bits"),
        )
    )
    distinct_df = reliable_checkpoint(
        fingerprints.groupBy("bits").agg(F.min("id").alias("id"))
    )
    roots = connected_components(
        _find_near_duplicate_edges(distinct_df, radius, tile_size)
    )

    members = joins.join_lookup(
        distinct_df, "bits", roots.withColumnRenamed("node", joins.JOIN_KEY)
    )
    members = members.withColumn("root", F.coalesce("root", "bits"))
    labeled = joins.join_lookup(
        members, "root", joins.build_lookup(members, "root", least=F.min("id"))
    )
    lookup = labeled.select(F.col("bits").alias(joins.JOIN_KEY), "least")
    return joins.join_lookup(fingerprints, "bits", lookup).select(
        F.col("id").alias(id_column),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("least").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep the row with the minimum ID in each near-duplicate group, with all its columns.

    Null IDs sort first. Rows with the same ID and text are deduplicated to a single row.
    """
    key_col = unique_column_name(docs, "document")
    keyed_df = docs.withColumn(key_col, row_key(id_column, text_column))
    groups = near_duplicate_groups(
        keyed_df,
        id_column=key_col,
        text_column=text_column,
        shingle_words=shingle_words,
        radius=radius,
    )
    canonical_keys = groups.filter(F.col(key_col) == F.col("component_id")).select(
        key_col
    )
    return (
        keyed_df.join(canonical_keys, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _block_pair_masks(radius: int) -> list[int]:
    """Return a signed 64-bit mask for each pair of blocks."""
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be from 0 to 62 bits")
    num_blocks = radius + 2
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    return [
        ((mask_a | mask_b) + 2**63) % 2**64 - 2**63
        for mask_a, mask_b in combinations(block_masks, 2)
    ]


def candidate_tile_pairs(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return the ``left`` and ``right`` tiles of distinct ``bits`` that may contain near duplicates."""
    bits = F.col("bits")
    bucket_keys = [
        F.xxhash64(F.lit(mask), bits.bitwiseAND(mask))
        for mask in _block_pair_masks(radius)
    ]
    bucketed = fingerprints.select(
        bits, F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes = joins.build_lookup(bucketed, "bucket", size=F.count("*")).filter(
        "size > 1"
    )
    num_salts = F.ceil(F.col("size") / tile_size)
    popcount = F.bit_count(bits).alias("ones")
    salt = F.pmod(F.xxhash64(bits), num_salts).alias("part")
    tiles = reliable_checkpoint(
        joins.join_lookup(bucketed, "bucket", bucket_sizes, "inner")
        .groupBy("bucket", popcount, salt)
        .agg(F.collect_list(bits).alias("tile"), F.max(num_salts).alias("parts"))
    )
    # Give each tile pair its own join key so a skewed bucket is spread across tasks.
    replicated = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    left = (
        replicated.withColumn("gap", F.explode(F.sequence(F.lit(0), F.lit(radius))))
        .filter("gap > 0 OR part <= other")
        .selectExpr("bucket", "ones + gap AS ones", "part", "other", "tile AS left")
    )
    right = replicated.selectExpr(
        "bucket", "ones", "other AS part", "part AS other", "tile AS right"
    )
    return left.join(right, ["bucket", "ones", "part", "other"]).select("left", "right")


def _find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    tile_pairs = candidate_tile_pairs(fingerprints, radius, tile_size)
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius), "high bigint, low bigint"
    )


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges, num_buffered = [], 0
    for batch in batches:
        for left, right in zip(*map(_iter_tiles, batch.columns)):
            left_idx, right_idx = np.nonzero(
                np.bitwise_count(left[:, None] ^ right) <= radius
            )
            if len(left_idx):
                edges.append(np.stack([left[left_idx], right[right_idx]]))
                num_buffered += len(left_idx)
            if num_buffered >= _LINKS_AT_ONCE:
                yield _spanning_forest(np.hstack(edges))
                edges, num_buffered = [], 0
    if edges:
        yield _spanning_forest(np.hstack(edges))


def _iter_tiles(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy().view(np.uint64)
    offsets = column.offsets.to_pylist()
    return (values[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to at most one per node while preserving connected components."""
    nodes, endpoints = np.unique(edges.view(np.int64), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"high": nodes[is_non_root], "low": nodes[parent[is_non_root]]}
    )
