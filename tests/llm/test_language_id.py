"""Tests for language identification: n-gram profile encoding and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslake.llm import jobs
from opslake.llm.language_id import NgramEncoder, LanguageModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)

# Synthetic training sentences, keyed by language code.
EXAMPLES = {
    "en": "the weather is rather nice and the children are playing with their friends",
    "de": "das Wetter ist schön und die Kinder spielen draußen mit ihren Freunden",
    "ru": "сегодня хорошая погода и дети играют со своими друзьями",
}


def test_profile_is_weighted_sum_of_trigram_hypervectors():
    encoder = NgramEncoder(dimensions=256)
    cjk_text = "".join(map(chr, range(0x4E00, 0x5E00)))
    texts = ["Abab, AB-ab abc!", "", random_words(1, 300), cjk_text]
    profiles = encoder.bundles([text.encode() for text in texts], np.arange(len(texts)))
    for text, profile in zip(texts, profiles):
        letters = "".join(char if char.isalpha() else " " for char in text.lower())
        padded = f" {' '.join(letters.split())} "
        expected = np.zeros(256)
        for trigram, count in Counter(zip(padded, padded[1:], padded[2:])).items():
            first, second, third = encoder.letter_vectors(
                np.array([ord(char) for char in trigram])
            )
            expected += (
                count.bit_length() * np.roll(first, 2) * np.roll(second, 1) * third
            )
        assert profile.tolist() == expected.tolist()


def test_letter_vectors_are_nearly_orthogonal():
    vectors = NgramEncoder().letter_vectors(np.arange(200)).astype(float)
    assert np.abs(vectors @ vectors.T / vectors.shape[1] - np.eye(200)).max() < 0.16


def test_predicts_unseen_sentences_and_handles_edge_cases(spark):
    train_texts = EXAMPLES | {None: "unlabelled", "xx": None}
    model = LanguageModel.fit(
        make_documents(spark, list(train_texts.values()), lang=list(train_texts))
    )
    assert model.languages == ("de", "en", "ru")

    texts = [
        "THEIR MOTHER AND THE OTHERS",
        "die Freunde und ihre Kinder",
        "хорошие дети",
    ]
    docs = make_documents(spark, texts + EDGE_CASE_TEXTS).withColumn(
        "score", F.lit("taken")
    )
    rows = collect_by_id(model.predict(docs))
    assert [rows[doc_id].lang_pred for doc_id in range(3)] == ["en", "de", "ru"]
    for row in rows.values():
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letters
        assert 0 <= row.score <= has_letters
    assert model.predict(docs.limit(0)).count() == 0


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    docs = make_documents(
        spark, ["same words", "same words"], [1, 1], lang=["zz", "aa"]
    )
    predictions = LanguageModel.fit(docs).predict(docs).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("aa", 1.0)] * 2
    predictions = LanguageModel.fit(docs.limit(0)).predict(docs).collect()
    assert [(row.lang_pred, row.score) for row in predictions] == [("und", 0.0)] * 2


def test_fit_rejects_high_cardinality_label_column(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("lang"), F.lit("text").alias("text")
    )
    with pytest.raises(ValueError):
        LanguageModel.fit(docs)


def test_job_is_accurate_on_held_out_documents(spark, feeds):
    labelled_df = jobs.read_table(spark, feeds, "documents").dropna(
        subset=["text", "lang"]
    )
    rows = (
        jobs.identify_languages(spark, feeds)
        .filter("held_out")
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
