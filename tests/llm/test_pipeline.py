"""End-to-end corpus pipeline tests. All texts, including the low-quality ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from opslake.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words

DUPLICATE_PASSAGE = (
    f"{random_words('first half', 30)}\n{random_words('second half', 30)}"
)
BENCHMARK_ITEM = random_words("item", 25)
LONG_LINE = random_words("long line", 4000)

CLEAN_DOCS = {doc_id: random_words(doc_id, 60) for doc_id in range(40)}
LOW_QUALITY_DOCS = {
    doc_id: random_words(doc_id, 60).replace(" ", "$$ ") for doc_id in range(40, 60)
}
EDGE_CASE_DOCS = {
    100: f"{random_words(100, 30)}\n{DUPLICATE_PASSAGE}",
    101: f"{DUPLICATE_PASSAGE}\n{random_words(101, 30)}",
    102: LONG_LINE,
    103: f"{LONG_LINE} bakoli",
    104: CLEAN_DOCS[0],
    105: f"{random_words(105, 30)} {BENCHMARK_ITEM} {random_words(106, 30)}",
    106: CLEAN_DOCS[2],
}
CONFLICTING_COLUMNS = [
    "score",
    "Predicted",
    "removed_lines",
    "_document",
    "_spans",
    "token_ids",
    "decoded",
]


@pytest.fixture
def corpus(spark, folder):
    """Write the labels and benchmark tables and return their directory."""
    labelled_docs = CLEAN_DOCS | LOW_QUALITY_DOCS
    quality = [int(doc_id in CLEAN_DOCS) for doc_id in labelled_docs]
    labels = make_documents(
        spark, list(labelled_docs.values()), list(labelled_docs), quality=quality
    )
    labels.drop("text").write.parquet(f"{folder}/labels.parquet")
    benchmark = make_documents(spark, [BENCHMARK_ITEM]).withColumnRenamed(
        "doc_id", "item_id"
    )
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_expected_documents_and_preserves_other_columns(spark, corpus):
    texts = (
        CLEAN_DOCS
        | LOW_QUALITY_DOCS
        | EDGE_CASE_DOCS
        | dict(enumerate(EDGE_CASE_TEXTS, 200))
    )
    docs = make_documents(
        spark,
        [*texts.values(), CLEAN_DOCS[1], random_words("no id", 60)],
        [*texts, 1, None],
    )
    docs = docs.withColumns(
        {"n_chars": F.lit(0), **dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))}
    )
    input_columns = docs.columns
    remaining_ids = {None, *texts}
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(f"{corpus}/{name}")
        docs = spark.read.parquet(f"{corpus}/{name}")
        rows = {row.doc_id: row for row in docs.collect()}
        assert docs.columns == input_columns
        assert {
            row[column] for row in rows.values() for column in CONFLICTING_COLUMNS
        } == {"mine"}
        dropped_by_stage[name], remaining_ids = remaining_ids - set(rows) - set(
            range(200, 300)
        ), set(rows)

    # Line deduplication empties both exact duplicates (104 and 106). The first is then kept
    # as the representative of the near-duplicate group of empty texts.
    assert list(dropped_by_stage.values()) == [
        set(LOW_QUALITY_DOCS),
        set(),
        {103, 106},
        {105},
    ]
    assert rows[104].text == ""
    assert (rows[100].text, rows[101].text) == (
        EDGE_CASE_DOCS[100],
        random_words(101, 30),
    )
    assert rows[101].n_chars == len(rows[101].text)
    encoded = corpus_pipeline.tokenize(spark, docs, corpus).collect()
    assert len(encoded) == len(rows) and all(row.round_trip for row in encoded)


def test_empty_input_produces_empty_output(spark, corpus):
    make_documents(spark, ["x"]).limit(0).write.parquet(f"{corpus}/documents.parquet")
    assert jobs.read_table(spark, corpus, "documents").isEmpty()
    result = corpus_pipeline.run(spark, corpus)
    assert (
        result.columns == ["doc_id", "token_ids", "n_tokens", "round_trip"]
        and result.isEmpty()
    )
