"""Compare every job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from opslake import duckdb_sql
from opslake.catalog import jobs
from tests.helpers import assert_same_rows, run_duckdb_query

# The reference queries for these jobs cover every column except the serialized message value.
MESSAGE_KEY_QUERIES = {
    "publish_directory": "directory_message_keys",
    "publish_tickets": "ticket_message_keys",
    "publish_crm_roles": "crm_message_keys",
    "publish_licenses": "license_message_keys",
    "publish_monitoring": "monitoring_message_keys",
}
COMPARED_JOBS = [
    name for name in jobs() if name in duckdb_sql.names() or name in MESSAGE_KEY_QUERIES
]


@pytest.fixture(scope="module")
def results(spark, feeds, request):
    """Yield a future per selected job. Jobs run concurrently as each leaves most cores idle."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name):
        return jobs()[name](spark.newSession(), feeds).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", COMPARED_JOBS)
def test_job_matches_reference_sql(name, results, feeds):
    expected = run_duckdb_query(feeds, MESSAGE_KEY_QUERIES.get(name, name))
    actual = results[name].result()
    if name in MESSAGE_KEY_QUERIES:
        actual = actual.drop_columns("msg_value")
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
