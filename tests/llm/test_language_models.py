"""Compare the context-tree and unigram language models against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from opslake.llm import jobs, key_tables
from opslake.llm.context_tree import ContextTree
from opslake.llm.numbering import IntegerKeyIndexer
from opslake.llm.unigram import UnigramModel
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)


class ReferenceContextTree:
    """Sequential context-tree weighting (CTW), where each bit updates one leaf-to-root path."""

    def __init__(self, depth, texts):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))
        for text in texts:
            for decision in self.decisions(text):
                self.nodes.update(self.updated(*decision))

    def decisions(self, text):
        data = (
            b"\xff" * self.depth
            + b" ".join((text or "").encode().lower().split())
            + b"\xff"
        )
        for offset in range(self.depth, len(data)):
            bits = f"{data[offset]:08b}"
            for bit_index in range(8):
                yield bits[:bit_index], data[offset - self.depth : offset], int(
                    bits[bit_index]
                )

    def updated(self, prefix, context, bit):
        """Yield each node's key and state after observing `bit`, leaf to root, without storing them."""
        delta = None
        for start in range(len(context) + 1):
            counts, log_kt, log_children, log_weighted = self.nodes[
                prefix, context[start:]
            ]
            log_kt += math.log2((counts[bit] + 0.5) / (sum(counts) + 1))
            log_mixture = log_kt
            if delta is not None:
                log_children += delta
                log_mixture = (
                    max(log_kt, log_children)
                    + math.log2(1 + 2 ** -abs(log_kt - log_children))
                    - 1
                )
            delta = log_mixture - log_weighted
            counts = counts[0] + 1 - bit, counts[1] + bit
            yield (prefix, context[start:]), (counts, log_kt, log_children, log_mixture)

    def bits(self, text):
        total = 0.0
        for decision, count in Counter(self.decisions(text)).items():
            *_, (root_key, updated_root) = self.updated(*decision)
            total += count * (self.nodes[root_key][3] - updated_root[3])
        return total


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def test_key_indices_are_stable_as_table_grows():
    indexer = IntegerKeyIndexer()
    rng = np.random.default_rng(1)
    batches = [rng.integers(0, size, size) << 20 for size in (10, 5_000, 400_000)]
    batch_indices = [indexer.numbers(keys) for keys in batches]
    assert all(
        np.array_equal(indexer.keys[indices], keys)
        for indices, keys in zip(batch_indices, batches)
    )
    assert len(indexer.keys) == len(np.unique(np.concatenate(batches)))


@pytest.mark.parametrize("depth", [2, 4])
def test_code_lengths_match_reference_across_shards_and_blocks(spark, depth):
    train_texts = [random_words(seed, 30) for seed in range(12)] + EDGE_CASE_TEXTS[:-1]
    texts = [
        train_texts[0],
        random_words("new", 30),
        "unseen ЖЗИ bytes",
        *EDGE_CASE_TEXTS,
    ]
    model = ContextTree.fit(
        make_documents(spark, train_texts), depth=depth, shard_grams=100
    )
    rows = collect_by_id(model.score(make_documents(spark, texts), block_bytes=10_000))
    reference = ReferenceContextTree(depth, train_texts)
    for doc_id, text in enumerate(texts):
        expected_bits = reference.bits(text)
        assert rows[doc_id].bits_per_byte * rows[doc_id].n_bytes == pytest.approx(
            expected_bits
        )
        assert rows[doc_id].log10_probability == pytest.approx(
            -expected_bits * math.log10(2)
        )


def test_in_distribution_text_has_lower_bits_per_byte_than_shuffled_text(spark):
    model = ContextTree.fit(
        make_documents(spark, [random_words(seed, 300) for seed in range(20)])
    )
    text = random_words("new", 200)
    shuffled = "".join(random.Random(1).sample(text, len(text)))
    rows = collect_by_id(model.score(make_documents(spark, [text, shuffled])))
    assert rows[0].bits_per_byte < 2.2 < 6 < rows[1].bits_per_byte


def test_models_handle_empty_training_set_and_duplicate_rows(spark):
    docs = make_documents(spark, ["a b", "a b", None], [1, 1, None])
    docs = docs.withColumns(dict.fromkeys(["block", "key", "id"], F.lit("mine")))
    tree_model = ContextTree.fit(docs.limit(0))
    unigram_model = UnigramModel.fit(docs.limit(0))
    scored = tree_model.score(docs).orderBy("doc_id").collect()
    assert [row[:3] for row in scored] == [(None, 1, 8.0), (1, 4, 8.0)]
    scored = unigram_model.score(docs).orderBy("doc_id").collect()
    assert list(map(tuple, scored)) == [(None, 1, 0, 0.0), (1, 3, 0, 0.0)]
    assert UnigramModel.fit(docs).total == 7
    assert (
        tree_model.score(docs.limit(0)).count()
        == unigram_model.score(docs.limit(0)).count()
        == 0
    )


def test_job_counts_tokens_from_training_split_only(
    spark, small_feeds, folder, monkeypatch
):
    monkeypatch.setattr(key_tables, "_KEYS_AT_ONCE", 1000)
    texts = [
        doc.text for doc in jobs.read_table(spark, small_feeds, "documents").collect()
    ]
    texts += EDGE_CASE_TEXTS * 3
    make_documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    rows = collect_by_id(jobs.score_likelihood(spark, folder))

    held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in range(len(texts))
    ]
    counts = Counter(
        t
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for t in tokens(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for token in tokens(text)]
        assert rows[doc_id][1:5] == (
            held_out[doc_id],
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        assert rows[doc_id].base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert rows[doc_id].score < 0
