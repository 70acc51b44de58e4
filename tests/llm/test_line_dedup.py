"""Tests for line-chunk deduplication, using handwritten cases and a reference implementation."""

import random
from itertools import groupby

import xxhash
from pyspark.sql import functions as F

from opslake.llm import jobs, line_dedup
from opslake.llm.line_dedup import chunk_lines, remove_repeated_chunks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    get_physical_plan,
    uses_python_worker,
    random_words,
)


def make_lines(seed, count, words_per_line):
    return [random_words(f"{seed}/{i}", words_per_line) for i in range(count)]


def reference_chunks(text):
    """Split text into content-defined chunks with a two-line window and a 100-byte target size."""
    chunks, previous = [], None
    for line in text.split("\n"):
        line_hash = int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True)
        current = line_hash % (2**31 - 1), len(line.encode())
        rolling_hash = previous and (previous[0] * 1_000_003 + current[0]) % (2**31 - 1)
        if previous is None or rolling_hash % 100 <= max(previous[1], current[1]):
            chunks.append([])
        chunks[-1].append(line)
        previous = current
    return chunks


def reference_dedup(texts):
    seen = set()
    for text in texts:
        flagged_chunks, retained_lines = [], []
        for chunk in map(tuple, reference_chunks(text or "")):
            flagged_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        for is_duplicate, run in groupby(flagged_chunks, lambda pair: pair[0]):
            run_lines = [line for _, chunk in run for line in chunk]
            word_counts = [len(line.encode().split()) for line in run_lines]
            if not is_duplicate or (
                sum(map(bool, word_counts)) < 2 and sum(word_counts) <= 50
            ):
                retained_lines += run_lines
        yield None if text is None else "\n".join(retained_lines)


def run_dedup(spark, texts):
    rows = collect_by_id(remove_repeated_chunks(make_documents(spark, texts)))
    return [rows[doc_id].text for doc_id in range(len(texts))]


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = make_lines("shared", 4, 20)
    unique_lines = [make_lines(seed, 3, 20) for seed in range(3)]
    texts = [
        "\n".join([*lines[:offset], *passage, *lines[offset:]])
        for offset, lines in enumerate(unique_lines, 1)
    ]
    rows = collect_by_id(
        remove_repeated_chunks(make_documents(spark, texts, [5, 7, 9]))
    )
    assert [rows[doc_id].text for doc_id in (5, 7, 9)] == [
        texts[0],
        *("\n".join(lines) for lines in unique_lines[1:]),
    ]
    assert [rows[doc_id].removed_spans for doc_id in (5, 7, 9)] == [
        [],
        [(3, 6)],
        [(4, 7)],
    ]
    assert [rows[doc_id].removed_lines for doc_id in (5, 7, 9)] == [0, 4, 4]


def test_removes_single_duplicate_line_only_above_fifty_words(spark):
    at_limit = random_words("a", 50)
    over_limit = random_words("b", 51)
    texts = [f"{at_limit}\n{random_words(n, 20)}\n{over_limit}" for n in range(2)]
    assert run_dedup(spark, texts) == [texts[0], f"{at_limit}\n{random_words(1, 20)}"]


def test_short_lines_form_chunks_with_shift_resistant_boundaries(spark):
    menu_lines = make_lines("menu", 200, 2)
    texts = ["\n".join(make_lines(shift, shift, 2) + menu_lines) for shift in (0, 1, 7)]
    chunks = chunk_lines(make_documents(spark, texts).toDF("doc", "text")).collect()
    hashes = [
        {chunk.hash for chunk in chunks if chunk.doc == doc_id} for doc_id in range(3)
    ]
    assert 15 < len(hashes[0]) < 60
    assert all(len(hashes[0] - doc_hashes) <= 1 for doc_hashes in hashes)


def test_hash_collisions_are_resolved_by_comparing_bytes(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_chunk_hash", lambda lines: F.size(lines) * 0)
    texts = ["\n".join(make_lines(seed, 4, 20)) for seed in (1, 2, 3, 1)]
    assert run_dedup(spark, texts) == [*texts[:3], ""]


def test_mixed_corpus_matches_reference(spark):
    rng = random.Random(3)
    blocks = [
        make_lines(n, rng.randint(1, 12), rng.choice([0, 1, 3, 20, 60]))
        for n in range(40)
    ]
    texts = ["\n".join(sum(rng.choices(blocks, k=4), [])) for _ in range(60)]
    texts += EDGE_CASE_TEXTS * 2 + ["\n".join(make_lines("many", 30_000, 1) * 2)]
    assert run_dedup(spark, texts) == list(reference_dedup(texts))


def test_handles_null_and_duplicate_ids_and_column_conflicts(spark):
    text = "\n".join(make_lines(0, 3, 20))
    conflicting_columns = [
        "_spans",
        "_lines",
        "_owner",
        "_cuts",
        "doc",
        "start",
        "hash",
        "_key",
        "a.b",
    ]
    docs = make_documents(spark, [text] * 4, [None, None, 1, 1]).withColumns(
        {
            "tags": F.create_map(F.lit("k"), F.lit(1)),
            **dict.fromkeys(conflicting_columns, F.lit("mine")),
        }
    )
    rows = remove_repeated_chunks(docs).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [text, text, "", ""]
    assert {row[name] for row in rows for name in conflicting_columns} == {"mine"}
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_spans_are_aggregated_once_for_duplicate_rows(spark, monkeypatch):
    original_stretches = line_dedup._stretches

    def stretches_with_size_check(spans, *args):
        checked_spans = F.when(
            F.size(spans) > 3, F.raise_error("a span for each copy")
        ).otherwise(spans)
        return original_stretches(checked_spans, *args)

    monkeypatch.setattr(line_dedup, "_stretches", stretches_with_size_check)
    text = "\n".join(make_lines(0, 3, 20))
    result = remove_repeated_chunks(make_documents(spark, [text] * 400, [1, 2] * 200))
    counts = result.groupBy("doc_id", "text", "removed_lines").count().collect()
    assert sorted(counts) == [(1, text, 0, 200), (2, "", 3, 200)]


def test_job_matches_reference_without_python_worker(spark, feeds):
    docs = jobs.read_table(spark, feeds, "documents").orderBy("doc_id").collect()
    result = jobs.deduplicate_lines(spark, feeds)
    rows = collect_by_id(result)
    assert [rows[doc.doc_id].text for doc in docs] == list(
        reference_dedup(doc.text for doc in docs)
    )
    assert not uses_python_worker(result)
    assert "Cartesian" not in get_physical_plan(result)
