"""Test helpers for building small synthetic corpora and inspecting results."""

import random

import pyarrow as pa

SYLLABLES = "ba ko li mu ne ra si to vu ze pha dro qui wen yol".split()

# Null, empty and blank texts, unusual whitespace, multiple scripts, and one very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two WORDS",
    "12 345 !?",
    "nul\x00byte and\x1cseparator and\xa0hard space",
    "ÄÖÜ İstanbul straße ΣΊΣΥΦΟΣ 漢字かな 🙂👍🏽 e\u0301",
    "line one\r\nline two\n\n\nline five\n",
    "long " * 40_000,
]


def random_words(seed, count):
    """Return `count` space-separated synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(count))


def make_documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame from the texts. IDs default to a sequence starting at zero."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    )


def collect_by_id(df, id_column="doc_id"):
    """Collect a DataFrame into a dict of rows keyed by ID."""
    return {row[id_column]: row for row in df.collect()}


def get_physical_plan(df):
    """Return the physical plan as a string (the final AQE plan if `df` was already collected)."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def uses_python_worker(df):
    """Return whether any operator in the physical plan runs in a Python worker."""
    return any(
        marker in get_physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
