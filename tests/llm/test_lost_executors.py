"""Verify that corpus jobs return the same rows when executor state is lost between steps."""

import pytest

import corpus_pipeline
from opslake.llm import jobs
from tests.losses import collect_with_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.score_likelihood,
        jobs.judge_urls,
        jobs.search_embeddings,
    ],
    ids=lambda job: job.__name__,
)
def test_results_are_unchanged_after_executor_loss(spark, small_feeds, job):
    expected = sorted(job(spark, small_feeds).collect())
    actual = sorted(collect_with_executor_loss(spark, lambda: job(spark, small_feeds)))
    assert expected
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert list(actual_row) == [
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        ]
