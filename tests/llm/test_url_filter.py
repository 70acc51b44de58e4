"""Tests for the Bloom filter cascade and URL filtering rules. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from opslake.llm import jobs
from opslake.llm.bloom_cascade import BloomCascade, CascadeTooLarge
from opslake.llm.url_filter import filter_urls
from opslake.operators.frames import create_literal_df
from tests.llm.corpus import get_physical_plan, uses_python_worker

RULES = [
    *jobs.URL_RULES,
    {"verdict": "allow", "host": "Both.test", "path": None},
    {"verdict": "block", "host": "both.test", "path": ""},
    {"verdict": "perhaps", "host": "org", "path": "/"},
    {"verdict": "block", "host": None, "path": "/"},
]
CASES = {
    "http://a.example.net/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "HTTPS://EXAMPLE.NET/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net": ("example.net", "", None, "allow"),
    "http://example.net?next=/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "http://planet/": ("planet", "/", None, "allow"),
    "x://É.example.com/de/://b/": (
        "É.example.com",
        "/de/://b/",
        "example.com/de/",
        "block",
    ),
    "http://www.spam.org/fr/1": ("www.spam.org", "/fr/1", "org/fr/", "allow"),
    "http://www.spam.org/de/1": ("www.spam.org", "/de/1", None, "block"),
    "http://www.spam.org:8080/": ("www.spam.org:8080", "/", None, "block"),
    "http://me:word@Spam.org.:80/": ("me:word@spam.org.:80", "/", None, "block"),
    "http://spam.org./": ("spam.org.", "/", None, "block"),
    "http://spam.org@good.org/": ("spam.org@good.org", "/", None, "allow"),
    "http://nospam.org/de/1": ("nospam.org", "/de/1", None, "allow"),
    "http://both.test": ("both.test", "", "both.test", "block"),
    "http://" + "a." * 20_000 + "net/": ("a." * 20_000 + "net", "/", "net/", "block"),
    "file:///en/": ("", "/en/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_filter_lists(spark):
    rules_df = create_literal_df(
        spark, "verdict string, host string, path string", RULES
    )
    return rules_df, create_literal_df(
        spark, "host string", [{"host": "spam.org"}, {"host": None}]
    )


def test_cascade_eliminates_false_positives_of_single_filter(spark):
    universe_df = spark.range(60_000).select(
        "id", F.concat(F.lit("key "), "id").alias("key")
    )
    members_df = universe_df.filter("id % 30 = 0")
    cascade = BloomCascade.build(members_df, universe_df, first_error_rate=0.25)
    assert universe_df.filter(cascade.levels[0].passes(F.col("key"))).count() > 10_000
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(
            cascade.contains(F.col("key")) != (F.col("id") % 30 == 0)
        ).count()
        == 0
    )
    with pytest.raises(CascadeTooLarge):
        BloomCascade.build(members_df, universe_df, max_bytes=100)


@pytest.mark.parametrize("max_bytes", [1 << 20, 0], ids=["by cascade", "by join"])
def test_longest_matching_rule_takes_precedence_over_blocklist(spark, max_bytes):
    pages_df = spark.createDataFrame([(url,) for url in [*CASES, None]], "url string")
    pages_df = pages_df.withColumns(
        dict.fromkeys(["host", "_best", "key", "_address"], F.lit("mine"))
    )
    rows = filter_urls(
        pages_df, *make_filter_lists(spark), max_bytes=max_bytes
    ).collect()
    assert len(rows) == len(CASES) + 1
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == CASES
    assert {(row["_best"], row.key, row["_address"]) for row in rows} == {("mine",) * 3}


def test_empty_rules_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages_df = spark.createDataFrame([("http://spam.org/",)], "url string")
    empty_dfs = (df.limit(0) for df in make_filter_lists(spark))
    assert [row.verdict for row in filter_urls(pages_df, *empty_dfs).collect()] == [
        "allow"
    ]
    assert filter_urls(pages_df.limit(0), *make_filter_lists(spark)).count() == 0


def test_url_filter_job_uses_no_join_shuffle_or_python_worker(spark, small_feeds):
    verdicts_df = jobs.judge_urls(spark, small_feeds)
    assert not any(
        keyword in get_physical_plan(verdicts_df)
        for keyword in ("Join", "Exchange", "html")
    )
    assert not uses_python_worker(verdicts_df)
