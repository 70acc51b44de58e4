"""Compare the corpus jobs that can be expressed in SQL against reference queries in DuckDB."""

import pytest

from opslake.llm import jobs
from tests.helpers import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize(
    ("job", "statement"),
    [(jobs.judge_urls, "url_verdicts"), (jobs.search_embeddings, "best_matches")],
)
def test_job_matches_reference_sql(spark, feeds, job, statement):
    actual = job(spark, feeds).toArrow()
    expected = run_duckdb_query(feeds, statement)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
