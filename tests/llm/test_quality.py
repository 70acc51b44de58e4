"""Tests for the quality classifier: feature extraction, scoring and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslake.llm import jobs, quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)

FAST_TRAINING_CONFIG = quality.TrainingConfig(bucket_bits=12, epochs=2, min_steps=200)


def make_low_quality_text(seed):
    """Return synthetic text deliberately corrupted with symbol noise."""
    return random_words(seed, 40).replace(" ", "$$ ")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        random_words(seed, 40) if seed % 2 else make_low_quality_text(seed)
        for seed in range(40)
    ]
    return make_documents(spark, texts, quality=[seed % 2 for seed in range(40)])


@pytest.fixture(scope="module")
def model(examples):
    return quality.fit(examples, examples, training=FAST_TRAINING_CONFIG)


def test_features_are_independent_of_batching():
    texts = [b"one two two", b"", b"x", "drei vier fünf".encode()]
    batch_features = list(quality.extract_features(texts, 1 << 16))
    for text, features in zip(texts, batch_features):
        assert (
            features.tolist()
            == next(quality.extract_features([text], 1 << 16)).tolist()
        )
    assert [len(features) for features in batch_features[:3]] == [
        3 + 2 + 12 + 11 + 10,
        0,
        1 + 2 + 1,
    ]


def test_score_is_softmax_of_mean_embedding_logits(spark, model):
    texts = [random_words("new", 40), make_low_quality_text("new"), *EDGE_CASE_TEXTS]
    docs = make_documents(spark, texts).withColumn("score", F.lit("taken"))
    rows = collect_by_id(quality.score(docs, model, threshold=0.3))
    assert rows[0].score > 0.9 and rows[1].score < 0.1
    for doc_id, text in enumerate(texts):
        vectors = model.embeddings[
            next(quality.extract_features([(text or "").encode()], 1 << 12))
        ]
        mean_embedding = vectors.sum(axis=0, dtype=float) / max(len(vectors), 1)
        exp_logits = np.exp(model.weights @ mean_embedding + model.bias)
        assert rows[doc_id].score == pytest.approx(
            exp_logits[1] / exp_logits.sum(), abs=1e-5
        )
        assert rows[doc_id].predicted == (rows[doc_id].score >= 0.3)


def test_fit_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, examples, model
):
    docs = examples.union(examples).union(
        make_documents(spark, ["a", "b"], [90, None], quality=[7, 1])
    )
    retrained_model = quality.fit(
        docs.repartition(5), docs, training=FAST_TRAINING_CONFIG
    )
    assert all(
        np.array_equal(expected, actual)
        for expected, actual in zip(model, retrained_model)
    )


def test_data_parallel_training_learns_to_classify(spark, examples, monkeypatch):
    monkeypatch.setattr(quality, "_SHARD_ROWS", 10)
    averaged_model = quality.fit(examples, examples, training=FAST_TRAINING_CONFIG)
    rows = collect_by_id(
        quality.score(
            make_documents(
                spark, [random_words("new", 40), make_low_quality_text("new")]
            ),
            averaged_model,
        )
    )
    assert (rows[0].predicted, rows[1].predicted) == (1, 0)


def test_scores_are_one_half_without_labels(examples):
    untrained_model = quality.fit(
        examples, examples.limit(0), training=FAST_TRAINING_CONFIG
    )
    assert {
        row.score for row in quality.score(examples, untrained_model).collect()
    } == {0.5}
    assert quality.score(examples.limit(0), untrained_model).count() == 0


def test_job_is_accurate_on_held_out_split_without_label_leakage(spark, feeds):
    docs, labels = (
        jobs.read_table(spark, feeds, name) for name in ("documents", "labels")
    )
    scored_df = jobs.score_quality(spark, feeds)
    rows = scored_df.filter("held_out").join(labels.dropna(), "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.96

    flipped_label = F.when(jobs.held_out(5), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    rescored_df = jobs.with_quality_scores(
        docs, labels.withColumn("quality", flipped_label)
    )
    assert (
        rescored_df.select("doc_id", "score")
        .exceptAll(scored_df.select("doc_id", "score"))
        .count()
        == 0
    )
