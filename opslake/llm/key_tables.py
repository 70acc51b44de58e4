"""Count the keys in texts, and sum per-key values from lookup tables of any size.

A key is a word or an n-gram. The lookup table stays distributed. Texts are hash-partitioned into
blocks, each block's distinct keys are joined to the table, and the results are cogrouped with the
block in one task. A key that occurs in every text therefore costs one row per block rather than
one per occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opslake.llm.kernels import iter_text_batches
from opslake.llm.numbering import BytesKeyIndexer, IntegerKeyIndexer

BLOCK_BYTES = 24 << 20

_ROW_BYTES = 32
_KEYS_AT_ONCE = 1 << 20


class KeyExtractor(NamedTuple):
    """A function that splits texts into keys, and the indexer class (``numbering``) for them.

    ``split`` returns the flattened keys of a batch of texts and the per-text offsets into them.
    Every text must produce at least one key.
    """

    split: Callable[[list[bytes]], tuple[pa.Array | np.ndarray, np.ndarray]]
    numbering: type[BytesKeyIndexer] | type[IntegerKeyIndexer]


def count_keys(docs: DataFrame, text_column: str, keys: KeyExtractor) -> DataFrame:
    """Return each distinct ``key`` in the texts with its ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partial_key_counts((batch.column(0) for batch in batches), keys)

    schema = f"key {keys.numbering.kind}, count bigint"
    partial_counts = docs.select(text_column).mapInArrow(count_partition, schema)
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def assign_blocks(
    docs: DataFrame, id_column: str, text_column: str, block_bytes: int
) -> DataFrame:
    """Assign each distinct ``id`` and ``text`` to a ``block`` of up to about ``block_bytes``."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    row_hash = F.xxhash64("id", "text")
    hash_stats = rows.groupBy(row_hash).agg(
        F.max(row_bytes).alias("size"), F.count("*").alias("copies")
    )
    total_bytes, max_copies = (
        hash_stats.agg(F.sum("size"), F.max("copies")).fillna(0).first()
    )
    if max_copies > 1:
        # Duplicates would all hash to the same block. Skip this shuffle when there are none.
        rows = rows.distinct()
    num_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.withColumn("block", F.pmod(row_hash, F.lit(num_blocks)))


def distinct_block_keys(blocks: DataFrame, keys: KeyExtractor) -> DataFrame:
    """Return one row per ``block`` and distinct ``key`` in that block's texts."""

    def extract_keys(block: pa.Table) -> pa.Table:
        indexer = keys.numbering()
        for texts in iter_text_batches(block["text"], indexer.slice_bytes):
            indexer.numbers(keys.split(texts)[0])
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(indexer.keys)),
                "key": indexer.keys,
            }
        )

    return blocks.groupBy("block").applyInArrow(
        extract_keys, f"block bigint, key {keys.numbering.kind}"
    )


def sum_over_keys(
    blocks: DataFrame, keys: KeyExtractor, block_keys: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Return each row's ``id``, ``n_keys``, and each lookup column summed over the row's keys.

    ``lookup`` must have one row per ``key``. Missing keys contribute zero.
    """
    value_schema = lookup.drop("key").schema

    def sum_block(block: pa.Table, key_values: pa.Table) -> pa.Table:
        indexer = keys.numbering()
        order = np.argsort(
            indexer.numbers(key_values["key"].combine_chunks()), kind="stable"
        )
        # Keys missing from the lookup get higher indices, which are clipped to the appended zero.
        columns = {
            name: np.append(key_values[name].to_numpy()[order], 0)
            for name in value_schema.names
        }
        sums = {name: [] for name in ("n_keys", *columns)}
        for texts in iter_text_batches(block["text"], indexer.slice_bytes):
            batch_keys, offsets = keys.split(texts)
            indices = indexer.numbers(batch_keys)
            sums["n_keys"].append(np.diff(offsets))
            for name, column in columns.items():
                sums[name].append(
                    np.add.reduceat(column.take(indices, mode="clip"), offsets[:-1])
                )
        return pa.table(
            {"id": block["id"], **{name: np.concatenate(sums[name]) for name in sums}}
        )

    key_values = block_keys.join(lookup.hint("shuffle_hash"), "key")
    schema = StructType().add("id", blocks.schema["id"].dataType).add("n_keys", "long")
    cogrouped = blocks.groupBy("block").cogroup(key_values.groupBy("block"))
    return cogrouped.applyInArrow(
        sum_block, StructType(schema.fields + value_schema.fields)
    )


def _partial_key_counts(
    columns: Iterable[pa.Array], keys: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    """Yield partial key counts, flushing whenever the number of distinct keys exceeds the limit."""
    indexer = keys.numbering()
    counts = np.zeros(_KEYS_AT_ONCE, np.int64)
    for column in columns:
        for texts in iter_text_batches(column, indexer.slice_bytes):
            indices = indexer.numbers(keys.split(texts)[0])
            if should_flush := len(indexer.keys) > _KEYS_AT_ONCE:
                counts = np.pad(counts, (0, len(indexer.keys) - len(counts)))
            np.add.at(counts, indices, 1)
            if should_flush:
                yield pa.record_batch({"key": indexer.keys, "count": counts})
                indexer = keys.numbering()
                counts = np.zeros(_KEYS_AT_ONCE, np.int64)
    yield pa.record_batch({"key": indexer.keys, "count": counts[: len(indexer.keys)]})
