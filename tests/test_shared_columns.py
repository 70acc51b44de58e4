"""Jobs that share merged tables prune unused columns and match the results from full tables."""

import pytest

from opslake.operators import identity
from opslake.operators.frames import union_all
from opslake.plans import audits, dashboards, reports
from opslake.plans.estate import Estate
from opslake.sources import landing as feeds
from opslake.sources.store import Store
from opslake.tables import USER_LICENSES, USERS, audit_sample_table
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    day,
    make_directory_entry,
    get_executed_plan,
    make_df,
    write_feed,
    make_page,
)

UNUSED_COLUMNS = {
    "member_of_dns",
    "object_sid",
    "job_title",
    "created_datetime",
    "hardware",
    "role_name",
}


@pytest.fixture
def odd_feeds(folder):
    """Write synthetic feeds with null keys and strings, a shared email, and every row duplicated."""

    def user(name, exported=1, **attributes):
        return make_directory_entry(
            f"CN={name},OU=Staff",
            exported=exported,
            sam_account_name=name,
            **attributes,
        )

    def account(user_id, principal_name, skus, **columns):
        licenses = [{"sku_id": sku} for sku in skus]
        id_fields = {"user_id": user_id, "user_principal_name": principal_name}
        return {
            **id_fields,
            "fetched_at": day(1),
            "assigned_licenses": licenses,
            **columns,
        }

    def problem_event(event_id, trigger_id, fetched_day=1, **columns):
        id_fields = {"eventid": event_id, "objectid": trigger_id}
        return {**id_fields, "fetched_at": day(fetched_day), "severity": "5", **columns}

    hosts = [{"hostid": "1", "host": "web", "available": "1"}, {"hostid": "2"}]
    triggers = [{"triggerid": "t", "description": "Down", "hosts": [{"host": "web"}]}]
    rows_by_feed = {
        feeds.DIRECTORY_ENTRIES: [
            user(
                "ann", mail="ann@corp.example", display_name="Ann Lee", department="Old"
            ),
            user("ann", 2, mail="ann@corp.example", display_name="Ann Lee"),
            user(
                "twin",
                user_principal_name="ANN@corp.example",
                department="IT",
                title="Admin",
            ),
            user(
                "bob", mail="bob@corp.example", display_name="Bob Ray", manager="CN=ann"
            ),
            user("bare"),
            user("svc-backup"),
            user(None),
        ],
        feeds.CLOUD_USERS: [
            account(
                "1",
                "Ann@corp.example",
                ["a", "b"],
                department="Sales",
                job_title="Clerk",
            ),
            account(
                "2",
                "ann@corp.example",
                ["b"],
                department="Legal",
                account_enabled=False,
            ),
            account("3", "bob@corp.example", [], department="Legal"),
            account("4", None, ["a"], display_name="Nobody"),
        ],
        feeds.SKU_NAMES: [],
        feeds.ASSET_SHEET_ROWS: [],
        feeds.ODATA_PAGES: [
            make_page(1, {"value": [{"roleid": "r", "name": "Any"}]}, entity="roles")
        ],
        feeds.RPC_PAGES: [
            make_page(1, {"result": hosts}, rpc_method="host.get"),
            make_page(2, {"result": triggers}, rpc_method="trigger.get"),
        ],
        feeds.MONITOR_PROBLEMS: [
            problem_event(1, "t"),
            problem_event(2, "t"),
            problem_event(2, "t", 2, r_eventid="9"),
            problem_event(3, None),
        ],
    }
    for feed, rows in rows_by_feed.items():
        write_feed(folder, feed, rows * 2)
    return folder


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """Record the column names of each checkpointed DataFrame."""
    column_sets = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        column_sets.append(set(df.columns))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return column_sets


def test_kpis_by_dimension_checkpoints_only_required_columns(
    spark, odd_feeds, checkpoints
):
    kpis_df = dashboards.kpis_by_dimension(spark, odd_feeds)
    assert not UNUSED_COLUMNS & set.union(*checkpoints)
    assert sum("license_count" in columns for columns in checkpoints) == 1
    assert_same_rows(
        kpis_df, dashboards.kpis_by_dimension(spark, Estate(spark, odd_feeds))
    )


def test_kpis_by_dimension_supports_non_default_dimensions(spark, odd_feeds):
    dimensions = ["employees.job_title", "roles.role_name"]
    measures = ["multi_licensed_users", "orphan_role_count"]
    assert_rows(
        dashboards.kpis_by_dimension(
            spark, odd_feeds, by=dimensions, measures=measures
        ),
        "dimension_value measure_value",
        [("Clerk", 1.0), ("Admin", 1.0), (None, 0.0), ("Any", 1.0)],
    )


def test_active_problem_filter_is_pushed_below_host_join(spark, odd_feeds):
    kpis_df = dashboards.monitoring_kpis(spark, odd_feeds, by=["hostname"])
    plan = kpis_df._jdf.queryExecution().optimizedPlan().toString()
    lines_below_join = plan.partition("Join LeftOuter")[2].splitlines()
    assert any("Filter" in line and "= problem" in line for line in lines_below_join)
    assert_rows(kpis_df, "hostname active_alerts", [("web", 1), (None, 0)])


def test_licenses_are_counted_per_email_in_one_shuffle(spark):
    emails = {"ann": "ann@corp.example", "bob": "bob@corp.example", "bare": None}
    users = [
        {"sam_account": name, "email": email, "is_service_account": False}
        for name, email in emails.items()
    ]
    assignments = [
        ("ann", "a"),
        ("ann", "a"),
        ("ann", "b"),
        ("ann", None),
        ("bob", None),
        ("bare", "a"),
    ]
    licenses = [
        {"user_id": name, "email": emails[name], "sku_id": sku}
        for name, sku in assignments
    ]
    employees_df = identity.employees(
        make_df(spark, USERS, users), make_df(spark, USER_LICENSES, licenses)
    )
    shuffles = [
        line
        for line in get_executed_plan(employees_df).splitlines()
        if "Exchange hash" in line
    ]
    assert shuffles and not any("sku_id" in line for line in shuffles)
    assert ("license_count", "bigint") in employees_df.dtypes
    assert_rows(
        employees_df, "sam_account license_count", [("ann", 2), ("bob", 0), ("bare", 0)]
    )


def test_audit_checkpoints_only_required_columns(spark, odd_feeds, store, checkpoints):
    summary_df = audits.audit_summary(spark, odd_feeds, store)
    assert not UNUSED_COLUMNS & set.union(*checkpoints)
    assert (
        sum({"ad_enabled", "license_count"} <= columns for columns in checkpoints) == 1
    )
    expected_counts = {
        "license_gap": 2,
        "ad_entra_gap": 2,
        "no_laptop": 4,
        "shadow_devices": 2,
        "active_alerts": 2,
        "service_accounts": 4,
    }
    assert_rows(
        summary_df,
        "check_name finding_count",
        [*expected_counts.items(), ("stale_tickets", -1)],
    )

    def read_audit_samples(sample_store):
        return union_all(
            sample_store.read(audit_sample_table(name)) for name in expected_counts
        )

    unpruned_store = Store(spark, f"{store.root}-whole")
    audits.audit_summary(
        spark, Estate(spark, odd_feeds), unpruned_store, only=list(expected_counts)
    )
    assert_same_rows(read_audit_samples(store), read_audit_samples(unpruned_store))


def test_audit_does_not_prune_caller_supplied_provider(spark, odd_feeds):
    provider = Estate(spark, odd_feeds)
    audits.audit_summary(spark, provider, only=["service_accounts"])
    assert provider[USERS].columns == USERS.names
    assert_rows(
        reports.service_account_activity(spark, provider),
        "sam_account",
        [("svc-backup",)],
    )
