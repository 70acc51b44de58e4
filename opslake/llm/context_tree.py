"""A byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions. Each decision, identified by the preceding
bits, has a context tree over the preceding bytes. A node counts the zeros and ones seen in its
context and computes a Krichevsky-Trofimov (KT) estimate from them. Its weighted probability is the
mean of that estimate and the product of its children's weighted probabilities, so the root mixes
all context lengths according to how well they fit the training data.

Counts are frozen during scoring, so scores are independent of row order. The tree is sharded by
the two most recent context bytes. Only the top of the tree, at most 65,536 nodes regardless of
corpus size, is collected to the driver and sent to every shard.

An n-gram packs a byte and its context into one integer: the byte in the lowest position, then the
most recent context byte, and so on. Node keys use the same layout, with the decision in place of
the byte.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from opslake.llm.kernels import lengths_to_offsets
from opslake.llm.key_tables import (
    BLOCK_BYTES,
    KeyExtractor,
    count_keys,
    assign_blocks,
    sum_over_keys,
    distinct_block_keys,
)
from opslake.llm.numbering import IntegerKeyIndexer
from opslake.session import reliable_checkpoint

# Never occurs in valid UTF-8. Used as the end-of-text marker and to left-pad the context.
_BOUNDARY_BYTE = b"\xff"
_NUM_TOP_NODES = 256 * 256


class _TreeLevel(NamedTuple):
    """The nodes at one depth: bit counts, KT mixing weights and log weighted probabilities."""

    seen: np.ndarray
    weight: np.ndarray
    log_weighted: np.ndarray

    @classmethod
    def of(cls, bit_counts: np.ndarray, log_children: np.ndarray | None) -> _TreeLevel:
        log_kt = _log_gamma(bit_counts + 0.5).sum(axis=1) - _log_gamma(
            bit_counts.sum(axis=1) + 1
        )
        log_kt -= math.log(math.pi)
        if log_children is None:
            return cls(bit_counts, np.ones(len(bit_counts)), log_kt)
        log_total = np.logaddexp(log_kt, log_children)
        return cls(bit_counts, np.exp(log_kt - log_total), log_total - math.log(2))

    def mixed(
        self, idx: np.ndarray, outcome: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Return each outcome's probability, mixing its node's KT estimate with ``child_prob``."""
        estimate = (self.seen[idx, outcome] + 0.5) / (
            self.seen[idx, 0] + self.seen[idx, 1] + 1
        )
        return self.weight[idx] * estimate + (1 - self.weight[idx]) * child_prob


@dataclass(frozen=True)
class ContextTree:
    """A fitted model: the training n-gram ``counts`` and the ``top`` two levels of the tree.

    Texts are normalised by lowercasing ASCII letters, joining words with a single space and
    appending an end-of-text byte. Null texts are treated as empty. Rows with a duplicate id and
    text all count in training, but are scored once.
    """

    counts: DataFrame
    depth: int
    top: tuple[_TreeLevel, _TreeLevel]
    shard_grams: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        depth: int = 4,
        shard_grams: int = 100_000,
    ) -> ContextTree:
        """Fit the model by counting every byte with its ``depth`` (2 to 4) bytes of context.

        Each task processes about ``shard_grams`` distinct n-grams at a time. With an empty
        training set, every byte costs eight bits.
        """
        if not 2 <= depth <= 4:
            raise ValueError(
                "the depth must be from 2 to 4 bytes, which bounds a shard's size"
            )
        counts = reliable_checkpoint(
            count_keys(docs, text_column, _ngram_key_extractor(depth))
        )
        sum_columns = ("zeros", "ones", "log_children")
        schema = ", ".join(["node bigint", *(f"{name} double" for name in sum_columns)])
        nodes = (
            _group_by_shard(counts, shard_grams)
            .applyInArrow(lambda shard: _summarise_shard(shard, depth), schema)
            .groupBy("node")
            .agg(*(F.sum(name).alias(name) for name in sum_columns))
            .toArrow()
        )
        node_stats = np.zeros((_NUM_TOP_NODES, len(sum_columns)))
        node_stats[nodes["node"].to_numpy()] = np.column_stack(
            [nodes[name] for name in sum_columns]
        )
        first_level = _TreeLevel.of(node_stats[:, :2], node_stats[:, 2])
        root = _TreeLevel.of(
            first_level.seen.reshape(256, 256, 2).sum(axis=0),
            first_level.log_weighted.reshape(256, 256).sum(axis=0),
        )
        return cls(counts, depth, (first_level, root), shard_grams)

    def score(
        self,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each row's id, ``n_bytes``, ``bits_per_byte`` and ``log10_probability``.

        ``n_bytes`` includes the end-of-text byte.
        """
        depth = self.depth
        top = self.top
        extractor = _ngram_key_extractor(self.depth)
        blocks = assign_blocks(docs, id_column, text_column, block_bytes)
        block_keys = reliable_checkpoint(distinct_block_keys(blocks, extractor))
        zero_counts = block_keys.select("key", F.lit(0))
        ngrams = (
            self.counts.union(zero_counts)
            .groupBy("key")
            .agg(F.sum("count").alias("count"))
        )
        code_lengths = _group_by_shard(
            reliable_checkpoint(ngrams), self.shard_grams
        ).applyInArrow(
            lambda shard: _compute_code_lengths(shard, depth, top),
            "key bigint, bits double",
        )
        return sum_over_keys(blocks, extractor, block_keys, code_lengths).select(
            F.col("id").alias(id_column),
            F.col("n_keys").alias("n_bytes"),
            (F.col("bits") / F.col("n_keys")).alias("bits_per_byte"),
            (F.col("bits") * -math.log10(2)).alias("log10_probability"),
        )


def _ngram_key_extractor(depth: int) -> KeyExtractor:
    return KeyExtractor(partial(_extract_ngrams, depth=depth), IntegerKeyIndexer)


def _extract_ngrams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Read each sliding 8-byte window as a big-endian integer and mask it down to its n-gram."""
    text_windows = []
    for text in texts:
        padded = _BOUNDARY_BYTE * 7 + b" ".join(text.lower().split()) + _BOUNDARY_BYTE
        text_windows.append(np.ndarray(len(padded) - 7, ">i8", padded, strides=1))
    ngrams = np.concatenate(text_windows, dtype=np.int64)
    ngrams &= 256 ** (depth + 1) - 1
    return ngrams, lengths_to_offsets([len(windows) for windows in text_windows])


def _group_by_shard(ngrams: DataFrame, shard_grams: int) -> GroupedData:
    num_shards = max(1, math.ceil(ngrams.count() / shard_grams))
    shard_key = F.col("key").bitwiseAND(0xFFFF00)
    sharded = ngrams.withColumn(
        "shard", F.pmod(F.xxhash64(shard_key), F.lit(num_shards))
    )
    return sharded.repartition(min(num_shards, _NUM_TOP_NODES), "shard").groupBy(
        "shard"
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse].reshape(
        values.shape
    )


def _bit_contexts(ngrams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaf node and the outcome for the given bit of each n-gram's byte."""
    prefix_bits = (ngrams & 0xFF | 0x100) >> (8 - bit)
    return ngrams & ~0xFF | prefix_bits, ngrams >> (7 - bit) & 1


def _weight_subtrees(
    leaves: np.ndarray, outcome: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[np.ndarray, _TreeLevel, np.ndarray]:
    """Weight a shard's subtrees bottom-up, from the leaves to depth two.

    Return the depth-two node keys, their level and the probability of each outcome.
    """
    nodes, level, probability = None, None, 0.0
    for context_length in range(depth, 1, -1):
        mask = 256 ** (context_length + 1) - 1
        children = nodes
        nodes, node_idx = np.unique(leaves & mask, return_inverse=True)
        bit_counts = np.bincount(
            2 * node_idx + outcome, counts, 2 * len(nodes)
        ).reshape(-1, 2)
        log_children = None
        if level is not None:
            log_children = np.bincount(
                np.searchsorted(nodes, children & mask), level.log_weighted
            )
        level = _TreeLevel.of(bit_counts, log_children)
        probability = level.mixed(node_idx, outcome, probability)
    return nodes, level, probability


def _summarise_shard(shard: pa.Table, depth: int) -> pa.Table:
    """Return the shard's partial sums for the depth-one nodes."""
    ngrams = shard["key"].to_numpy()
    counts = shard["count"].to_numpy()
    sums = np.zeros((_NUM_TOP_NODES, 3))
    for bit in range(8):
        nodes, level, _ = _weight_subtrees(*_bit_contexts(ngrams, bit), counts, depth)
        np.add.at(
            sums, nodes & 0xFFFF, np.column_stack([level.seen, level.log_weighted])
        )
    nonzero = np.flatnonzero(sums.any(axis=1))
    return pa.table(
        [nonzero, *sums[nonzero].T], names=["node", "zeros", "ones", "log_children"]
    )


def _compute_code_lengths(
    shard: pa.Table, depth: int, top: tuple[_TreeLevel, _TreeLevel]
) -> pa.Table:
    ngrams = shard["key"].to_numpy()
    counts = shard["count"].to_numpy()
    bits = np.zeros(len(ngrams))
    for bit in range(8):
        leaves, outcome = _bit_contexts(ngrams, bit)
        probability = _weight_subtrees(leaves, outcome, counts, depth)[2]
        for level, mask in zip(top, (0xFFFF, 0xFF)):
            probability = level.mixed(leaves & mask, outcome, probability)
        bits -= np.log2(probability)
    return pa.table({"key": ngrams, "bits": bits})
