"""Unigram language model with additive smoothing, used as a baseline for other models."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.key_tables import (
    BLOCK_BYTES,
    KeyExtractor,
    count_keys,
    assign_blocks,
    sum_over_keys,
    distinct_block_keys,
)
from opslake.llm.numbering import BytesKeyIndexer
from opslake.session import reliable_checkpoint


def _tokens(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split each text into words, followed by an empty end-of-text token."""
    terminated = [(text.lower() + b" ").lstrip() for text in texts]
    tokens = pc.ascii_split_whitespace(
        pa.array(terminated, pa.binary()).view(pa.string())
    )
    return tokens.values.view(pa.binary()), tokens.offsets.to_numpy().astype(np.int64)


_TOKEN_EXTRACTOR = KeyExtractor(_tokens, BytesKeyIndexer)


@dataclass(frozen=True)
class UnigramModel:
    """Training token ``counts``, their ``total`` and the vocabulary size (``distinct``).

    Texts are split on ASCII whitespace with A to Z lowercased, and each gets one end-of-text token.
    A null text is treated as empty, so it has only that token. Duplicate rows (same id and text)
    all count in training, but are scored once.
    """

    counts: DataFrame
    total: int
    distinct: int

    @classmethod
    def fit(cls, docs: DataFrame, *, text_column: str = "text") -> UnigramModel:
        """Fit the model by counting the tokens in all documents."""
        counts = reliable_checkpoint(count_keys(docs, text_column, _TOKEN_EXTRACTOR))
        total, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
        return cls(counts, total or 0, vocab_size)

    def score(
        self,
        docs: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
        smoothing: float = 0.1,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return each row's id, ``n_tokens``, in-vocabulary ``n_known`` and ``log10_probability``.

        A token's probability is ``(count + smoothing) / (total + smoothing * (distinct + 1))``.
        """
        blocks = assign_blocks(docs, id_column, text_column, block_bytes)
        oov_log_prob = math.log10(
            smoothing / (self.total + smoothing * (self.distinct + 1))
        )
        token_scores = self.counts.select(
            "key",
            F.lit(1).cast("bigint").alias("n_known"),
            F.log10(F.col("count") / smoothing + 1).alias("gain"),
        )
        return sum_over_keys(
            blocks,
            _TOKEN_EXTRACTOR,
            distinct_block_keys(blocks, _TOKEN_EXTRACTOR),
            token_scores,
        ).select(
            F.col("id").alias(id_column),
            F.col("n_keys").alias("n_tokens"),
            "n_known",
            (F.col("gain") + F.col("n_keys") * oov_log_prob).alias("log10_probability"),
        )
