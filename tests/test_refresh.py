"""Tests for refresh jobs, views, audits, the SQL export and the CLI."""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from opslake import cli, tables
from opslake.catalog import jobs
from opslake.options import DEFAULT_AS_OF
from opslake.plans import api_loads, audits, dashboards, live_views, refresh
from opslake.plans.views import REPORTS
from opslake.sources import landing as feeds
from opslake.sources.store import MissingTable, Store
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    at,
    to_multiset,
    run_duckdb_query,
    make_directory_entry,
    make_df,
    write_feed,
    read_feed,
)


@pytest.fixture(scope="module")
def loaded(spark, small_feeds, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("loaded")))
    refresh.full_refresh(spark, small_feeds, store)
    return store


def test_repeated_refresh_returns_the_same_counts(spark, small_feeds, loaded):
    rerun_counts = refresh.full_refresh(spark, small_feeds, loaded.root)
    assert_same_rows(rerun_counts, run_duckdb_query(small_feeds, "full_refresh"))
    assert_rows(loaded.read(tables.RUN_LOG), "status", [("success",)] * 2)


@pytest.mark.parametrize(
    "name",
    [
        "employee_master",
        "active_problems",
        "license_summary",
        "kpi_status",
        "check_av_coverage",
    ],
)
def test_report_from_store_matches_report_from_feeds(spark, small_feeds, loaded, name):
    assert_same_rows(jobs()[name](spark, loaded), run_duckdb_query(small_feeds, name))


def test_live_views_match_reports_in_a_new_session(spark, small_feeds, loaded):
    live_views.create(loaded, "compared", DEFAULT_AS_OF)
    other_session = spark.newSession()
    with ThreadPoolExecutor(4) as pool:
        views = pool.map(
            lambda name: other_session.table(f"compared.{name}").toArrow(), REPORTS
        )
    for view, report in zip(views, REPORTS.values()):
        expected = run_duckdb_query(small_feeds, report.__name__)
        assert view.column_names == expected.column_names
        assert_same_rows(view, expected)


def test_live_views_reflect_loads_from_other_sessions_and_as_of_time(
    spark, folder, store
):
    live_views.create(store, "followed")
    query = (
        "SELECT sam_account, activity_status FROM followed.vw_service_account_activity"
    )
    assert spark.sql(query).isEmpty()

    new_year_2024 = "133485408000000000"
    for name in ("svc-a", "svc-b"):
        account = make_directory_entry(
            f"CN={name}", sam_account_name=name, last_logon_timestamp=new_year_2024
        )
        write_feed(f"{folder}/{name}", feeds.DIRECTORY_ENTRIES, [account])
        api_loads.sync_directory_users(
            spark.newSession(), f"{folder}/{name}", store.root
        )
    assert dict(spark.sql(query).collect()) == dict.fromkeys(
        ["svc-a", "svc-b"], "Stale (>90d)"
    )
    live_views.set_as_of(spark, at("2024-01-31"), "followed")
    assert_rows(spark.sql(query), "activity_status", [("Active",)] * 2)


def test_missing_feeds_are_logged_without_blocking_other_loads(
    spark, small_feeds, folder, store
):
    write_feed(folder, feeds.TICKET_PAGES, read_feed(small_feeds, feeds.TICKET_PAGES))
    counts = dict(refresh.full_refresh(spark, folder, store).collect())
    ticket_count = len(run_duckdb_query(small_feeds, "sync_tickets"))
    assert counts.pop("sdp_tickets") == ticket_count and set(counts.values()) == {0}
    assert "sync_hosts failed" in store.read(tables.RUN_LOG).first().error_message
    with pytest.raises(MissingTable, match=tables.DEVICES.name):
        dashboards.kpi_status(spark, store)

    (weekly_run,) = refresh.weekly_refresh(spark, folder, store).collect()
    assert (weekly_run.status, weekly_run.records_written) == ("failed", ticket_count)
    assert weekly_run.error_message.startswith("licenses failed")
    with pytest.raises(refresh.RefreshFailed):
        refresh.weekly_refresh(spark, folder, store, raise_on_failure=True)
    runs = store.read(tables.RUN_LOG, extras=True)
    assert runs.filter("started_at < finished_at").count() == 3


def test_setup_evolves_legacy_schemas_and_is_idempotent(spark, small_feeds, store):
    legacy_table = tables.Table(tables.USERS.name, "sam_account string, email string")
    store.replace(
        legacy_table,
        make_df(
            spark, legacy_table, [{"sam_account": "veteran", "email": "v@x.example"}]
        ),
    )
    counts = [
        to_multiset(refresh.setup_reporting_views(spark, small_feeds, store.root))
        for _ in range(2)
    ]
    assert counts[0] == counts[1]
    assert_rows(
        spark.sql("SELECT * FROM vw_employee_master WHERE sam_account = 'veteran'"),
        "canonical_email is_service_account ad_enabled",
        [("v@x.example", False, None)],
    )
    assert spark.table("vw_sdp_open_tickets").isEmpty()


def test_failing_check_does_not_affect_other_checks_or_samples(spark, feeds, store):
    api_loads.sync_directory_users(spark, feeds, store)
    summary = audits.audit_summary(
        spark, store, only=["shadow_devices", "service_accounts"]
    )
    suspect_accounts = run_duckdb_query(feeds, "suspect_accounts")
    assert_rows(
        summary,
        "check_name finding_count status",
        [
            ("shadow_devices", -1, "error"),
            ("service_accounts", len(suspect_accounts), "findings"),
        ],
    )
    sample = (
        store.read(tables.audit_sample_table("service_accounts"))
        .orderBy("position")
        .collect()
    )
    expected_names = sorted(filter(None, suspect_accounts["display_name"].to_pylist()))[
        :20
    ]
    assert [json.loads(row.finding)["display_name"] for row in sample] == expected_names


def test_check_without_findings_has_clean_status(spark, folder):
    regular_user = make_directory_entry(
        "CN=a", sam_account_name="a", mail="a@x.example", manager="CN=b"
    )
    write_feed(folder, feeds.DIRECTORY_ENTRIES, [regular_user])
    write_feed(folder, feeds.RPC_PAGES, [])
    summary = audits.audit_summary(
        spark, folder, only=["service_accounts", "shadow_devices"]
    )
    assert_rows(summary, "finding_count status", [(0, "clean")] * 2)


def test_cli_runs_loads_reports_and_sql_queries(
    spark, small_feeds, store, tmp_path, capsys
):
    cli.main(["load_endpoint_devices", "--landing", small_feeds, "--store", store.root])
    output = str(tmp_path / "overview")
    store_args = ["--store", store.root, "--as-of", "2024-01-31T14:00+02:00"]
    cli.main(["endpoint_overview", *store_args, "--output", output])
    expected = run_duckdb_query(small_feeds, "endpoint_overview")
    assert to_multiset(spark.read.parquet(output)) == to_multiset(expected)

    cli.main(
        ["sql", "SELECT 'groups: ' || count(*) FROM vw_kaspersky_overview", *store_args]
    )
    assert f"groups: {len(expected)}" in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="vw_employee_master"):
        cli.main(["sql", "SELECT * FROM vw_employee_master", *store_args])
    assert not store.exists(tables.USERS)


def test_cli_publishes_all_tickets_by_default(spark, small_feeds, store, tmp_path):
    output = str(tmp_path / "published")
    path_args = ["--landing", small_feeds, "--store", store.root]
    cli.main(["publish_tickets", *path_args, "--output", output])
    assert spark.read.parquet(output).filter("created_time < '2024-01-01'").count() > 0


def test_readme_lists_every_job():
    readme = Path(__file__).parent.with_name("README.md").read_text(encoding="utf-8")
    assert [name for name in jobs() if f"`{name}`" not in readme] == []
