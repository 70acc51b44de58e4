"""Tests for benchmark decontamination. All questions and documents are synthetic."""

import pytest
from pyspark.sql import functions as F

from opslake.llm import decontamination, jobs, templates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_words,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {5} to the market and buys {3} apples for {1}. "
    "On the way home {6} eats {4} apples and walks {7} {5} again. "
    "How many apples are left for {8} after the walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Maria", "Tom", 3, 12, 2, "km", "Maria", 3, "Tom"
)
PROSE_ITEM = random_words("item", 40)
SHORT_ITEM = "which planet has the shortest year"
BENCHMARK_ITEMS = [ORIGINAL_QUESTION, PROSE_ITEM, SHORT_ITEM, "yes or no", "", None]


@pytest.fixture(scope="module")
def benchmark(spark):
    return make_documents(spark, BENCHMARK_ITEMS).withColumnRenamed("doc_id", "item_id")


def embedded(passage):
    return f"{random_words('before', 30)} {passage}\n{random_words('after', 30)}"


def test_numbers_names_and_units_become_typed_slots():
    text = "If Ana pays $1,200.50 for five KG, THEN 3m or m 漢字"
    kinds = templates.Canonicaliser(3).tokens([text.encode(), b"", b"7"]).kind
    assert "".join("w#Nu"[kind] for kind in kinds) == "wNwu#w#uw#uwwww#"


def test_flags_only_contaminated_documents(spark, benchmark):
    edited_words = PROSE_ITEM.split()
    edited_words[10:11], edited_words[28:28] = ["changed"], ["put", "in"]
    leaks = {
        ORIGINAL_QUESTION: (0, False),
        ORIGINAL_QUESTION.upper().replace(" ", " ,\n"): (0, False),
        ORIGINAL_QUESTION.title(): (0, False),
        QUESTION_TEMPLATE.format(
            "Li", "Omar", 4.5, "nine", 7, "miles", "Li", 4.5, "Omar"
        ): (0, True),
        " ".join(edited_words): (1, False),
        " ".join(PROSE_ITEM.split()[5:18]): (1, False),
        f"{'filler ' * 50_000} {PROSE_ITEM}": (1, False),
        SHORT_ITEM: (2, False),
    }
    clean_texts = [
        QUESTION_TEMPLATE.format("Li", "Omar", 4, 9, 7, "miles", "Eve", 4, "Sam"),
        QUESTION_TEMPLATE.format("Li", "Li", 4, 9, 7, "miles", "Li", 4, "Li"),
        QUESTION_TEMPLATE.format("Li", "Omar", 4, 9, 7, "miles", "Li", 5, "Omar"),
        " ".join(PROSE_ITEM.split()[5:17]),
        "yes or no",
    ]
    texts = [*map(embedded, [*leaks, *clean_texts]), *EDGE_CASE_TEXTS]
    rows = collect_by_id(
        decontamination.flag_contaminated(make_documents(spark, texts), benchmark)
    )
    assert [rows[doc_id].contaminated for doc_id in range(len(texts))] == [
        doc_id < len(leaks) for doc_id in range(len(texts))
    ]
    matches = [
        (rows[doc_id].item_id, rows[doc_id].reparameterised)
        for doc_id in range(len(leaks))
    ]
    assert matches == list(leaks.values())
    assert (rows[0].share, rows[3].share, rows[5].matched_tokens) == (1.0, 1.0, 13)


def test_matches_do_not_cross_document_boundaries(spark, benchmark):
    docs = make_documents(spark, ["which planet has", "the shortest year"]).coalesce(1)
    assert decontamination.find_benchmark_matches(docs, benchmark).count() == 0


def test_saturated_bitmap_does_not_drop_matches(spark, benchmark, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BITMAP_BITS", 64)
    docs = make_documents(
        spark, [embedded(f"{PROSE_ITEM} {ORIGINAL_QUESTION}"), embedded("")]
    )
    rows = collect_by_id(decontamination.flag_contaminated(docs, benchmark))
    assert [(rows[doc_id].n_items, rows[doc_id].item_id) for doc_id in range(2)] == [
        (2, 0),
        (0, None),
    ]


def test_common_prefix_adds_no_candidates_but_counts_as_matched_tokens(
    spark, monkeypatch
):
    hit_dfs = []
    original_align = decontamination._consistent_alignments
    monkeypatch.setattr(
        decontamination,
        "_consistent_alignments",
        lambda df: hit_dfs.append(df) or original_align(df),
    )
    prefix = random_words("opening", 12)
    items = [f"{prefix} item{'x' * i} {random_words(i, 20)}" for i in range(100)]
    benchmark = make_documents(spark, items, [None, *range(1, 100)]).toDF(
        "item_id", "text"
    )
    texts = [f"{prefix} item", items[7], *[prefix] * 100]
    docs = make_documents(
        spark, list(map(embedded, texts)), [None, *range(1, len(texts))]
    )
    matches = (
        decontamination.find_benchmark_matches(docs, benchmark)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:3] for row in matches] == [(None, None, 13), (1, 7, 33)]
    assert hit_dfs[0].count() == (13 - 7) + (33 - 7)


def test_handles_null_and_duplicate_ids_column_conflicts_and_empty_input(
    spark, benchmark
):
    docs = make_documents(
        spark,
        [PROSE_ITEM, "clean", PROSE_ITEM, "clean", "clean"],
        [None, None, 1, 1, 1],
    )
    docs = docs.withColumns(
        dict.fromkeys(["_document", "item_id", "hash"], F.lit("mine"))
    )
    clean_df = decontamination.drop_contaminated(docs, benchmark.union(benchmark))
    assert clean_df.columns == docs.columns
    assert [row.text for row in clean_df.collect()] == ["clean"] * 3
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 5
    assert decontamination.flag_contaminated(docs.limit(0), benchmark).count() == 0


def test_job_flags_exactly_the_documents_containing_a_benchmark_item(spark, feeds):
    items = [
        row.text
        for row in jobs.read_table(spark, feeds, "benchmark").dropna().collect()
    ]
    rows = collect_by_id(jobs.find_benchmark_leaks(spark, feeds))
    for doc in jobs.read_table(spark, feeds, "documents").collect():
        assert rows[doc.doc_id].contaminated == any(
            item in (doc.text or "") for item in items
        )
