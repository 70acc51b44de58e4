"""Tests for the physical plan properties that determine whether jobs scale on a cluster."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from opslake import session
from opslake.operators import asset_sheets, joins, merge
from opslake.plans import api_loads, audits, dashboards, reports
from opslake.plans.estate import Estate
from opslake.sources.landing import CLOUD_USERS, SKU_NAMES, TICKET_PAGES, Landing
from opslake.tables import PROBLEMS, USER_LICENSES, USERS
from tests.helpers import (
    assert_rows,
    day,
    get_executed_plan,
    write_feed,
    make_page,
    settings,
)

# Make small test tables behave like tables that are too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one join key."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr("md5(string(id)) AS load", "if(id % 3 = 0, -1, id) AS owner")


def test_lookup_and_anti_joins_split_skewed_partitions(spark, skewed):
    owners = spark.range(-1, 1_000)
    with settings(spark, LARGE_SCALE_CONF):
        joined = joins.join_lookup(
            skewed, "owner", joins.build_lookup(owners, "id", rows=F.count("*"))
        )
        assert "skew=true" in get_executed_plan(joined)
        assert "skew=true" in get_executed_plan(
            joins.anti_join(skewed, "owner", owners, "id")
        )


def test_left_outer_join_splits_skewed_partitions_on_right_side(spark, skewed):
    with settings(spark, LARGE_SCALE_CONF):
        joined = joins.left_outer_join(spark.range(-2, 2), "id", skewed, "owner")
        assert "skew=true" in get_executed_plan(joined)
        assert joined.count() == 30_000 + 3


def test_large_sheet_is_parsed_across_multiple_partitions(spark):
    sheet_df = spark.range(200_000, numPartitions=1).selectExpr(
        "'huge' AS workbook",
        "'Others' AS sheet",
        "int(id) AS row_no",
        "array('Model') AS cells",
    )
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assets = asset_sheets.parse_other_assets(sheet_df)
        partition_sizes = [
            row["count"]
            for row in assets.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 199_999 and max(partition_sizes) < 50_000


@pytest.mark.parametrize(
    "report",
    [
        reports.employee_master,
        reports.asset_directory_match,
        reports.ticket_alert_correlation,
        reports.department_license_matrix,
        reports.device_security_posture,
        dashboards.executive_overview,
    ],
)
def test_reports_avoid_nested_loop_joins_python_udfs_and_windows(
    spark, small_feeds, report
):
    plan = get_executed_plan(report(spark, small_feeds))
    assert not re.search("NestedLoop|Cartesian|Python|InArrow|Window", plan)


def test_report_scans_only_required_feeds_and_columns(spark, small_feeds):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.problem_trend(spark, small_feeds))
    (read_schema,) = set(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert (
        re.findall(r"(\w+):", read_schema)
        == "eventid fetched_at severity clock r_clock".split()
    )


def test_page_filters_are_pushed_down_and_documents_are_parsed_once(spark, small_feeds):
    def get_final_plan(report):
        return get_executed_plan(report(spark, small_feeds)).split(
            "== Initial Plan =="
        )[0]

    plan = get_final_plan(reports.role_count_histogram)
    assert "EqualTo(entity,systemuserroles)" in plan and plan.count("from_json(") == 1
    assert (
        get_final_plan(reports.threat_timeline).count("from_xml(StructField(Worksheet")
        == 1
    )
    assert get_final_plan(reports.top_models).count("FileScan") == 1


def test_audit_merges_users_and_licenses_once(spark, small_feeds, monkeypatch):
    merge_counts = Counter()
    original_current_state = merge.current_state

    def count_merges(changes, table, order):
        merge_counts[table] += 1
        return original_current_state(changes, table, order)

    monkeypatch.setattr(merge, "current_state", count_merges)
    provider = Estate(spark, small_feeds)
    audits.audit_summary(
        spark, provider, only=["license_gap", "ad_entra_gap", "service_accounts"]
    )
    assert merge_counts == {USERS: 1, USER_LICENSES: 1}
    assert "FileScan" not in get_executed_plan(reports.identity_gap(spark, provider))


def test_filters_are_pushed_down_to_stored_tables(spark, small_feeds, store):
    api_loads.sync_problems(spark, small_feeds, store)
    store.compact(PROBLEMS)
    statuses = [row.status for row in store.read(PROBLEMS).collect()]
    assert statuses == sorted(statuses)
    assert "EqualTo(status,PROBLEM)" in get_executed_plan(
        reports.active_problem_counts(spark, store)
    )
    assert "GreaterThanOrEqual(clock" in get_executed_plan(
        reports.problem_trend(spark, store)
    )


def test_table_is_read_without_shuffle_after_reloading_a_folder(spark, folder, store):
    account = {"user_id": "u", "user_principal_name": "u@corp.example"}
    for fetch_day, assigned in enumerate([[], [{"sku_id": "s"}]], start=1):
        write_feed(
            folder,
            CLOUD_USERS,
            [{**account, "fetched_at": day(fetch_day), "assigned_licenses": assigned}],
        )
        write_feed(
            folder,
            SKU_NAMES,
            [{"sku_id": "s", "friendly_name": "Suite"}] * len(assigned),
        )
        licenses = api_loads.sync_user_licenses(spark, folder, store)
    assert "Exchange" not in get_executed_plan(licenses)
    assert_rows(licenses, "user_id sku_id friendly_name", [("u", "s", "Suite")])


def test_feed_with_enough_files_is_not_repartitioned(spark, folder):
    for _ in range(spark.sparkContext.defaultParallelism):
        write_feed(folder, TICKET_PAGES, [make_page(1, None)])
    assert "Exchange" not in get_executed_plan(
        Landing(spark, folder).read(TICKET_PAGES)
    )


def test_scratch_path_requires_checkpoint_dir_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.new_scratch_path(spark, "store")
