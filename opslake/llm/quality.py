"""A fastText-style classifier using supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into a learned embedding table. Each text is
represented by the mean of its embeddings, which a softmax layer maps to binary class probabilities.

Training uses stochastic gradient descent (SGD) in NumPy. In each epoch, shards of the labeled
sample train in parallel from the same initial model. Executors average the resulting parameters
block by block, so only one model is collected to the driver. Sampling, sharding and ordering are
hash-based, so the same rows produce the same model regardless of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm import kernels
from opslake.session import reliable_checkpoint

_LONGEST_GRAM = 4
_SHARD_ROWS = 2500
_MAX_SHARDS = 8
_MODEL_PARTS = 32
_SLICE_BYTES = 1 << 17
_NEGLIGIBLE_ERROR = 1e-4


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    ``max_examples`` caps the number of labeled IDs, which are sampled by ID hash. The embedding
    table has shape ``(2 ** bucket_bits, dimensions)``. A small sample is repeated until an epoch
    has at least ``min_steps`` steps. Both learning rates decay linearly to zero. The embedding
    rate is high because each embedding receives only a fraction of a text's gradient.
    """

    max_examples: int = 20_000
    bucket_bits: int = 17
    dimensions: int = 8
    epochs: int = 3
    min_steps: int = 1500
    embedding_rate: float = 400.0
    output_rate: float = 0.02
    seed: int = 1


class QualityModel(NamedTuple):
    """Model parameters: the ``embeddings`` table and the softmax ``weights`` and ``bias``."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on the full text of the documents labeled 0 or 1 in ``labels``.

    Other labels and null IDs are ignored. Conflicting labels for an ID resolve to 0, rows are
    deduplicated, and null text is treated as empty. With no training examples, the model scores
    every text 0.5.
    """
    sampled_labels = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"))
        .filter(F.isnotnull("id") & F.col("label").try_cast("double").isin(0, 1))
        .groupBy("id")
        .agg(F.min(F.col("label").cast("int")).alias("label"))
        .orderBy(F.xxhash64("id", F.lit(training.seed)), "id")
        .limit(training.max_examples)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    examples = reliable_checkpoint(
        texts.join(F.broadcast(sampled_labels), "id").distinct()
    )

    signs = np.random.default_rng(training.seed).choice([-1, 1], training.dimensions)
    model = QualityModel(
        np.zeros((1 << training.bucket_bits, training.dimensions), np.float32),
        np.array([-signs, signs], np.float32) / math.sqrt(training.dimensions),
        np.zeros(2, np.float32),
    )
    if count := examples.count():
        for epoch in range(training.epochs):
            model = _train_epoch(model, examples, count, training, epoch)
    return model


def score(
    docs: DataFrame,
    model: QualityModel,
    *,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if score >= threshold).

    Each row is scored independently on its full text. Null or blank text uses only the bias.
    """
    # Mean pooling and the output layer are linear, so each embedding reduces to one log-odds weight.
    feature_weights = model.embeddings.astype(float) @ (
        model.weights[1] - model.weights[0]
    )
    intercept = float(model.bias[1] - model.bias[0])

    def predict_proba(texts: list[bytes]) -> pa.Array:
        features = extract_features(texts, len(feature_weights))
        log_odds = intercept + np.array(
            [feature_weights.take(ids).sum() / max(len(ids), 1) for ids in features]
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    probability = kernels.map_texts(
        F.col(text_column), predict_proba, "double", _SLICE_BYTES
    )
    scored = docs.withColumn("score", probability)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_features(texts: list[bytes], num_buckets: int) -> Iterator[np.ndarray]:
    """Yield the embedding indices of each text's words, word bigrams and character n-grams.

    Features are case-sensitive, and all whitespace characters are equivalent. Bigrams of a
    repeated word all share one bucket, so what is learned about repetition generalizes to unseen
    words. ``num_buckets`` must be a power of two.
    """
    code_points, offsets = kernels.to_code_points(texts)
    (symbols,) = kernels.map_code_points(
        code_points, lambda char: 0 if char.isspace() else ord(char) + 1
    )
    multiplier = np.uint64(kernels.GOLDEN_RATIO_64)
    shift = np.uint64(65 - num_buckets.bit_length())

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> shift).view(np.int64)

    word_starts = np.flatnonzero((symbols[:-1] == 0) & (symbols[1:] != 0)) + 1
    words = kernels.hash_segments(symbols, word_starts)
    bigrams = to_buckets(
        np.where(words[:-1] == words[1:], 0, words[:-1] * multiplier + words[1:])
    )
    words = to_buckets(words)
    word_offsets = np.searchsorted(word_starts, offsets)

    ngrams_by_size, hashes = {}, symbols * multiplier
    for size in range(2, _LONGEST_GRAM + 1):
        hashes = (hashes[:-1] + symbols[size - 1 :] + np.uint64(size)) * multiplier
        ngrams_by_size[size] = to_buckets(hashes)

    for start, stop, word_start, word_stop in zip(
        offsets, offsets[1:], word_offsets, word_offsets[1:]
    ):
        if word_start == word_stop:
            yield words[:0]
        else:
            char_ngrams = (
                ids[start : stop - size + 1] for size, ids in ngrams_by_size.items()
            )
            yield np.concatenate(
                [
                    words[word_start:word_stop],
                    bigrams[word_start : word_stop - 1],
                    *char_ngrams,
                ]
            )


def _train_epoch(
    model: QualityModel,
    examples: DataFrame,
    count: int,
    training: TrainingConfig,
    epoch: int,
) -> QualityModel:
    num_shards = min(_MAX_SHARDS, math.ceil(count / _SHARD_ROWS))
    num_repeats = max(1, math.ceil(training.min_steps / count))
    sort_key = F.xxhash64("id", "text", "turn", F.lit(epoch), F.lit(training.seed))
    train_partition = partial(
        _train_shards, model, training, epoch, num_repeats * count / num_shards
    )
    param_blocks = (
        examples.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(num_repeats))))
        .select(
            F.pmod(sort_key, F.lit(num_shards)).alias("shard"),
            sort_key.alias("at"),
            "text",
            "label",
        )
        .repartition(4 * num_shards, "shard")
        .sortWithinPartitions("shard", "at")
        .mapInArrow(train_partition, "shard bigint, part bigint, values binary")
        .groupBy("part")
        .applyInArrow(_average_shard_models, "part bigint, values binary")
        .toArrow()
        .sort_by("part")
    )
    flat_params = np.frombuffer(
        b"".join(param_blocks["values"].to_pylist()), np.float32
    )
    means = np.split(flat_params, np.cumsum([param.size for param in model])[:-1])
    return QualityModel(
        *(mean.reshape(param.shape) for mean, param in zip(means, model))
    )


def _average_shard_models(copies: pa.Table) -> pa.Table:
    """Average one parameter block across shards, summing in shard order for deterministic rounding."""
    shard_values = copies.sort_by("shard")["values"].to_pylist()
    mean = sum(np.frombuffer(values, np.float32) for values in shard_values) / len(
        shard_values
    )
    return pa.table({"part": copies["part"][:1], "values": [mean.tobytes()]})


def _train_shards(
    start: QualityModel,
    training: TrainingConfig,
    epoch: int,
    steps: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run SGD over each shard's rows in order and yield the trained parameters in blocks."""

    def iter_examples() -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            text_batches = kernels.iter_text_batches(batch["text"], _SLICE_BYTES)
            features = (
                ids
                for texts in text_batches
                for ids in extract_features(texts, len(start.embeddings))
            )
            yield from zip(
                batch["shard"].to_pylist(), batch["label"].to_pylist(), features
            )

    for shard, shard_examples in groupby(iter_examples(), itemgetter(0)):
        model = QualityModel(*(param.copy() for param in start))
        for step, (_, label, feature_ids) in enumerate(shard_examples):
            progress = (epoch + min(step / steps, 1)) / training.epochs
            _sgd_step(model, feature_ids, label, training, 1 - progress)
        flat_params = np.concatenate([param.ravel() for param in model])
        for block_id, values in enumerate(np.array_split(flat_params, _MODEL_PARTS)):
            yield pa.record_batch(
                {"shard": [shard], "part": [block_id], "values": [values.tobytes()]}
            )


def _sgd_step(
    model: QualityModel,
    feature_ids: np.ndarray,
    label: int,
    training: TrainingConfig,
    decay: float,
) -> None:
    unique_ids, counts = np.unique(feature_ids, return_counts=True)
    frequencies = (counts / max(len(feature_ids), 1)).astype(np.float32)
    vectors = model.embeddings.take(unique_ids, axis=0)
    mean = frequencies @ vectors
    logits = model.weights @ mean + model.bias
    error = np.exp(logits - np.logaddexp(*logits))
    error[label] -= 1
    if abs(error[label]) < _NEGLIGIBLE_ERROR:
        return
    error *= decay
    embedding_update = np.outer(
        frequencies, training.embedding_rate * error @ model.weights
    )
    model.embeddings[unique_ids] = vectors - embedding_update
    model.weights[:] -= training.output_rate * np.outer(error, mean) / (1 + mean @ mean)
    model.bias[:] -= training.output_rate * error
