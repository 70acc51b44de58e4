"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1 values, derived from its code point. An n-gram
binds its letters by multiplying their vectors, each rotated by its position. A text's profile
bundles (sums) its n-gram vectors, and a language's prototype bundles the profiles of its texts.
A text is assigned the language whose prototype has the highest cosine similarity.

Each n-gram is weighted by the bit length of its count, so a heavily repeated word does not dominate
the profile. All sums are over integers, so results are independent of partitioning.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm import kernels

UNDETERMINED = "und"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
_BATCH_ROWS = 256
_MAX_NGRAMS_PER_BATCH = 2048
_MAX_MODEL_VALUES = 1 << 24


@dataclass(frozen=True)
class NgramEncoder:
    """Encodes n-grams of 1 to 3 letters into profiles of size ``dimensions``, a multiple of 64."""

    dimensions: int = 1024
    gram_letters: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.dimensions <= 0
            or self.dimensions % 64
            or not 1 <= self.gram_letters <= 3
        ):
            raise ValueError(
                "use a multiple of 64 dimensions and n-grams of 1 to 3 letters"
            )

    def letter_vectors(self, letters: np.ndarray) -> np.ndarray:
        """Return the pseudorandom vector for each code point."""
        num_words = self.dimensions // 64
        counters = (
            letters[:, None] + (self.seed << _CODE_POINT_BITS)
        ) * num_words + np.arange(num_words)
        bits = np.unpackbits(
            kernels.mix64(counters).astype("<u8").view(np.uint8), axis=1
        )
        return 2 * bits.view(np.int8) - 1

    def bundles(self, texts: list[bytes], group_ids: np.ndarray) -> np.ndarray:
        """Return the sum of the text profiles in each group. Group ids start at zero."""
        ngrams, ngram_idx, text_idx, weights = self._weighted_grams(texts)
        num_groups = group_ids.max() + 1
        flat_idx = ngram_idx * num_groups + group_ids[text_idx]
        sums = np.zeros((num_groups, self.dimensions))
        for start in range(0, len(ngrams), _MAX_NGRAMS_PER_BATCH):
            vectors = self._bound(ngrams[start : start + _MAX_NGRAMS_PER_BATCH])
            batch = slice(*np.searchsorted(ngram_idx, [start, start + len(vectors)]))
            group_weights = np.bincount(
                flat_idx[batch] - start * num_groups,
                weights[batch],
                len(vectors) * num_groups,
            )
            sums += group_weights.reshape(-1, num_groups).T.astype(
                np.float32
            ) @ vectors.astype(np.float32)
        return sums

    def _bound(self, ngrams: np.ndarray) -> np.ndarray:
        vectors = np.ones((len(ngrams), self.dimensions), np.int8)
        for position in range(self.gram_letters):
            letters = (
                ngrams >> (_CODE_POINT_BITS * position) & (1 << _CODE_POINT_BITS) - 1
            )
            distinct, inverse = np.unique(letters, return_inverse=True)
            vectors *= np.roll(self.letter_vectors(distinct), position, axis=1)[inverse]
        return vectors

    def _weighted_grams(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return the distinct n-grams and parallel arrays of n-gram index, text index and weight.

        The parallel arrays are sorted by n-gram index.
        """
        code_points, offsets = kernels.to_code_points(texts)
        (letters,) = kernels.map_code_points(code_points, _normalise_character)
        keep_mask = letters != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1]] = True
        letters = letters[keep_mask].astype(np.int64)
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        text_idx = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)

        num_ngrams = max(len(letters) - self.gram_letters + 1, 0)
        ngrams = letters[:num_ngrams]
        for position in range(1, self.gram_letters):
            ngrams = (
                ngrams << _CODE_POINT_BITS | letters[position : position + num_ngrams]
            )
        within_text = text_idx[:num_ngrams] == text_idx[self.gram_letters - 1 :]
        encoded = pa.array(ngrams[within_text]).dictionary_encode()
        flat_idx = (
            encoded.indices.to_numpy().astype(np.int64) * len(texts)
            + text_idx[:num_ngrams][within_text]
        )
        flat_idx, counts = np.unique(flat_idx, return_counts=True)
        return (
            encoded.dictionary.to_numpy(),
            *np.divmod(flat_idx, len(texts)),
            np.frexp(counts)[1],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with sorted ``languages`` and one row of ``prototypes`` for each."""

    encoder: NgramEncoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        text_column: str = "text",
        language_column: str = "lang",
        encoder: NgramEncoder = NgramEncoder(),
    ) -> LanguageModel:
        """Fit a prototype per language from the labelled texts, pre-aggregating within each batch.

        Null texts and texts without letters contribute nothing, and duplicate rows count each
        time. A language column with too many distinct values raises ``ValueError`` before any
        profiles are collected to the driver.
        """

        def sum_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                offset = 0
                for texts in kernels.iter_text_batches(
                    batch["text"], max_rows=_BATCH_ROWS
                ):
                    labels = (
                        batch["language"].slice(offset, len(texts)).dictionary_encode()
                    )
                    sums = encoder.bundles(texts, labels.indices.to_numpy()).astype(
                        np.int64
                    )
                    yield pa.record_batch(
                        {"language": labels.dictionary, "profile": list(sums)}
                    )
                    offset += len(texts)

        examples = docs.select(text_column, F.col(language_column).cast("string"))
        examples = examples.toDF("text", "language").dropna(subset="language")
        if (
            examples.select("language").distinct().count() * encoder.dimensions
            > _MAX_MODEL_VALUES
        ):
            raise ValueError(
                f"{language_column} has too many distinct values to be a language"
            )
        rows = (
            examples.mapInArrow(sum_profiles, "language string, profile array<bigint>")
            .select("language", F.posexplode("profile"))
            .groupBy("language", "pos")
            .agg(F.sum("col").alias("value"))
            .groupBy("language")
            .agg(
                F.sort_array(F.collect_list(F.struct("pos", "value")))["value"].alias(
                    "profile"
                )
            )
            .collect()
        )
        rows = sorted(row for row in rows if any(row.profile))
        prototypes = np.array([row.profile for row in rows], float).reshape(
            -1, encoder.dimensions
        )
        return cls(encoder, tuple(row.language for row in rows), prototypes)

    def predict(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add the predicted language as ``lang_pred`` and its cosine similarity as ``score``.

        Each text is classified independently and in full, and scores range from 0 to 1. Ties go
        to the first language alphabetically. Null texts and texts without letters get ``und`` with
        a score of 0, as do all texts if the model has no languages.
        """
        prediction = kernels.map_texts(
            F.col(text_column),
            self._nearest,
            "struct<language: string, score: double>",
            max_rows=_BATCH_ROWS,
        )
        prediction_col = F.col("lang_pred")
        return docs.withColumn("lang_pred", prediction).withColumns(
            {"lang_pred": prediction_col["language"], "score": prediction_col["score"]}
        )

    def _nearest(self, texts: list[bytes]) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles = self.encoder.bundles(texts, np.arange(len(texts)))
            similarities = (
                _l2_normalise(profiles) @ _l2_normalise(self.prototypes).T
            ).round(9)
            has_letters = [
                any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
            ]
            labels[has_letters] = np.array(self.languages, object)[
                similarities[has_letters].argmax(axis=1)
            ]
            scores[has_letters] = similarities[has_letters].max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])


def _normalise_character(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or a space for all others."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
