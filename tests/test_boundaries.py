"""Boundary-value tests for aggregate reports and KPIs, with rows on both sides of each threshold."""

from datetime import date

import pytest

from opslake import topics
from opslake.plans import audits, dashboards, refresh, reports
from opslake.sources.landing import TOPIC_MESSAGES
from opslake.streaming import consumers
from tests.helpers import assert_rows, at, day, write_feed, make_message
from tests.test_reports import NOW, SECOND, days_ago, make_license, make_user


def records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def get_single_row(df):
    (row,) = df.collect()
    return row.asDict()


@pytest.fixture(scope="module")
def crm(estate):
    """CRM tables where Ann has six roles (five in business unit a) and Bob has five (one unknown)."""
    roles = [
        (str(n), "Seller" if n < 2 else f"R{n}", "a" if n < 5 else "b")
        for n in range(7)
    ]
    assignments = [("ann", str(n), "ANN@x") for n in range(6)] + [
        ("bob", n, "none@x") for n in "0123?"
    ]
    return estate(
        roles=records("role_id role_name business_unit", *roles),
        role_assignments=records("user_id role_id user_upn", *assignments),
        users=[
            make_user("ann", department="Sales", last_logon=at("2023-11-02") - SECOND),
            make_user("cy", display_name="Cy", last_logon=at("2023-11-02")),
            make_user("svc", is_service_account=True, enabled=None),
        ],
        laptops=records("asset_tag assigned_to", ("t", "Lucy")),
        computers=records("enabled", (True,), (None,)),
    )


def test_role_reports(spark, crm):
    counts = [("Seller", 2), ("R2", 2), ("R3", 2), ("R4", 1), ("R5", 1), ("R6", 0)]
    assert_rows(reports.role_user_counts(spark, crm), "role_name user_count", counts)
    assert_rows(reports.orphan_roles(spark, crm), "role_id", [("6",)])
    assert_rows(
        reports.users_excessive_roles(spark, crm), "user_id role_count", [("ann", 6)]
    )
    assert_rows(
        reports.role_count_histogram(spark, crm),
        "role_count user_count",
        [(5, 1), (6, 1)],
    )
    assert_rows(
        reports.department_role_heatmap(spark, crm),
        "department role_name user_count",
        [("Sales", name, 1) for name, _ in counts[:5]],
    )


def test_governance_kpis_count_roles_within_each_business_unit(spark, crm):
    measures = "orphan_role_count over_privileged_users"
    assert_rows(dashboards.governance_kpis(spark, crm), measures, [(1, 1)])
    by_unit_df = dashboards.governance_kpis(spark, crm, by=["business_unit"])
    assert_rows(by_unit_df, f"business_unit {measures}", [("a", 0, 0), ("b", 1, 0)])


def test_review_reasons_and_account_totals(spark, crm):
    assert_rows(
        audits.accounts_needing_review(spark, crm),
        "sam_account reasons",
        [("ann", ["no_laptop", "over_privileged", "stale"]), ("svc", ["service"])],
    )
    assert list(get_single_row(dashboards.directory_stats(spark, crm)).values()) == [
        3,
        1,
        1,
        2,
        1,
    ]
    counts = dict(refresh.table_row_counts(spark, crm).collect())
    assert (len(counts), counts["dynamics_user_roles"], counts["sdp_tickets"]) == (
        16,
        11,
        0,
    )


@pytest.fixture(scope="module")
def hardware(estate):
    laptops = records(
        "row_no status lifecycle_stage production_year site assigned_to delivery_date",
        (1, "on hand", "Delivered", 2020, "EGYPT", None, date(2024, 1, 31)),
        (2, "On Hand", "Delivered", 2021, "KSA", None, date(2024, 2, 1)),
        (3, "Stock Ready", "Stock", 2022, "", "", date(2024, 2, 1)),
        (4, "stock ready", "External Maintenance", 2023, None, None, None),
        (5, "Stock", "Scrapped", 2024, None, " ", date(2024, 1, 1)),
        (6, "In Stock", "donated", 2025, None, None, None),
    )
    return estate(
        laptops=laptops, other_assets=records("asset_type", ("Stock",), (None,))
    )


def test_laptop_reports(spark, hardware):
    assert_rows(reports.laptops_unassigned(spark, hardware), "row_no", [(3,), (6,)])
    assert_rows(reports.recent_deliveries(spark, hardware, k=1), "row_no", [(2,)])
    assert_rows(
        reports.asset_age_risk(spark, hardware),
        "age_band laptop_count",
        [("Critical", 1), ("Aging", 2), ("Active", 2), (None, 1)],
    )
    assert_rows(
        reports.monthly_deliveries(spark, hardware),
        "delivery_month laptop_count",
        [(date(2024, 1, 1), 2), (date(2024, 2, 1), 2)],
    )
    sites_df = reports.assets_by_department_site(spark, hardware)
    assert_rows(
        sites_df, "egypt ksa other_sites no_site laptop_count", [(1, 1, 1, 3, 6)]
    )
    stages_df = reports.asset_stage_counts(spark, hardware).filter(
        "label IN ('Stock', 'Delivered')"
    )
    assert_rows(
        stages_df, "register item_count", [("laptops", 2), ("laptops", 1), ("other", 1)]
    )


def test_asset_kpis_are_case_insensitive(spark, hardware):
    measures = get_single_row(dashboards.asset_kpis(spark, hardware))
    assert list(measures.values()) == [2, 2, 1, 1, 1, 1, 2, 2, 1, 1, 50.0]


def test_dashboard_slice_does_not_filter_unrelated_tables(spark, hardware):
    assert_rows(
        dashboards.dashboard_distributions(
            spark, dashboards.sliced_tables(spark, hardware)
        ),
        "chart label item_count share_pct",
        [("asset_type", "Stock", 1, 50.0), ("asset_type", None, 1, 50.0)],
    )


def test_ticket_dates_split_at_midnight_and_status_is_case_sensitive(spark, estate):
    tickets = records(
        "status created_time is_overdue",
        ("Closed", day(2) - SECOND, True),
        ("closed", day(2), True),
        ("closed", day(3) - SECOND, None),
        (None, None, True),
    )
    source = estate(tickets=tickets)
    assert_rows(
        reports.ticket_daily_volume(spark, source),
        "ticket_date ticket_count",
        [(date(2024, 1, 1), 1), (date(2024, 1, 2), 2)],
    )
    assert_rows(
        reports.open_ticket_backlog(spark, source), "open_count overdue_count", [(2, 1)]
    )


@pytest.fixture(scope="module")
def monitored(estate):
    problems = records(
        "problem_id status severity severity_level acknowledged clock host_technical",
        (1, "PROBLEM", "High", 4, None, NOW - 90 * SECOND, "WEB"),
        (2, "PROBLEM", "High", 4, False, NOW, "unknown"),
        (3, "PROBLEM", "Average", 3, True, days_ago(30) - SECOND, None),
        (4, "RESOLVED", "Disaster", 5, False, days_ago(30), "web"),
    )
    hosts = records(
        "host_id hostname host_group available",
        ("1", "web", "Front", "Available"),
        ("2", "Web", "Front", "Unknown"),
        ("3", "web.corp", None, "Unavailable"),
        ("4", None, "", "Unknown"),
    )
    return estate(problems=problems, hosts=hosts, computers=[{"computer_name": "WEB"}])


def test_monitoring_reports(spark, monitored):
    assert_rows(
        reports.active_problem_counts(spark, monitored),
        "severity problem_count acknowledged_count unacknowledged_count",
        [("High", 2, 0, 1), ("Average", 1, 1, 0)],
    )
    trend_df = reports.problem_trend(spark, monitored)
    assert_rows(trend_df, "severity problem_count", [("High", 2), ("Disaster", 1)])
    severe_alerts_df = audits.check_active_alerts(spark, monitored)
    assert_rows(severe_alerts_df, "problem_id duration_minutes", [(1, 1.5), (2, 0.0)])
    assert_rows(
        audits.check_shadow_devices(spark, monitored), "host_id", [("3",), ("4",)]
    )


def test_alert_is_counted_once_per_host_group(spark, monitored):
    overall_kpis = get_single_row(dashboards.monitoring_kpis(spark, monitored))
    assert list(overall_kpis.values()) == [
        3,
        0,
        2,
        2,
        1,
        1,
        25.0,
        pytest.approx((1 + 0 + 721) / 3),
    ]
    measures = ["active_alerts", "avg_alert_age_hours", "host_availability_pct"]
    expected = {"Front": (1, 1, 50), None: (0, None, 0), "": (0, None, 0)}
    assert_rows(
        dashboards.kpis_by_dimension(
            spark, monitored, by=["host_group"], measures=measures
        ),
        "dimension_value measure measure_value",
        [
            (group, *pair)
            for group, values in expected.items()
            for pair in zip(measures, values)
        ],
    )
    with pytest.raises(ValueError, match="purchased"):
        dashboards.kpis_by_dimension(
            spark, monitored, by=["hosts.status"], measures=["purchased"]
        )


def test_signature_and_scan_ages_are_measured_from_midnight(spark, estate):
    devices = records(
        "protection_status av_bases_date last_scan real_time_protection threats_detected",
        ("ok", day(28), day(24), True, 2),
        ("Unprotected", day(28) - SECOND, day(24) - SECOND, False, None),
        ("Critical", None, day(24), None, 1),
        (None, day(28), day(24), True, 0),
    )
    measures = get_single_row(dashboards.endpoint_kpis(spark, estate(devices=devices)))
    assert list(measures.values()) == [1, 1, 0, 1, 25.0, 2, 1, 3, 0, 2]


@pytest.fixture(scope="module")
def licensed(estate):
    return estate(
        users=[
            make_user("ann", department="engineering"),
            make_user("bob", department="Sales"),
            make_user("gone", department="Sales", enabled=False, last_logon=day(1)),
            make_user("old-ann", email=None, upn="ANN@x", enabled=False),
        ],
        user_licenses=[
            make_license("a", "s", "ann@x", department="R&D"),
            make_license("a", "t", "ann@x", department="R&D"),
            make_license("b", None, "bob@x", department="Sales"),
            make_license("g", "s", "gone@x", department=""),
            make_license("g", "lost", "gone@x", department="Sales"),
        ],
        skus=records(
            "sku_id friendly_name capability_status", ("s", "S", "Enabled"), ("t", "S")
        ),
        account_pulls=records(
            "user_id fetched_at sku_ids",
            ("g", day(1), ["s", "lost"]),
            ("g", day(2), ["s"]),
        ),
        role_assignments=records(
            "user_id role_id user_upn", ("u", "r", "Who@x"), ("v", "r", "")
        ),
        laptops=records("asset_tag assigned_email", *[("pc", "GONE@x")] * 2),
    )


def test_license_reports(spark, licensed):
    by_department_df = reports.license_by_department(spark, licensed)
    assert_rows(
        by_department_df, "department friendly_name user_count", [("R&D", "S", 1)]
    )
    assert_rows(audits.check_license_gap(spark, licensed), "sam_account", [("bob",)])
    headcount_df = dashboards.department_headcount(spark, licensed)
    assert_rows(
        headcount_df, "department headcount", [("engineering", 1), ("Sales", 1)]
    )
    assert_rows(
        dashboards.slice_model(spark, licensed).filter("total_rows > 0"),
        "fact_table total_rows visible_rows",
        [("licenses", 5, 1), ("users", 4, 1), ("assignments", 2, 0), ("laptops", 2, 0)],
    )


def test_offboarding_gaps_exclude_revoked_licenses_and_emails_with_enabled_account(
    spark, licensed
):
    assert_rows(
        audits.offboarding_gaps(spark, licensed),
        "holding_type address item_id finding sam_account last_logon",
        [
            ("license", "gone@x", "s", "disabled_owner", "gone", day(1)),
            ("crm_role", "who@x", "r", "unknown_owner", None, None),
            *[("laptop", "gone@x", "pc", "disabled_owner", "gone", day(1))] * 2,
        ],
    )


def test_ou_tree_sorts_by_depth_and_threat_timeline_groups_by_day(spark, estate):
    source = estate(
        ous=records("depth path", (2, "A > B"), (1, "Z"), (1, "A")),
        threat_events=records("detected_at", (day(2) - SECOND,), (day(2),), (day(2),)),
    )
    assert [row.path for row in reports.ou_tree(spark, source).collect()] == [
        "A",
        "Z",
        "A > B",
    ]
    timeline = reports.threat_timeline(spark, source).collect()
    assert {row[0]: row[1] for row in timeline} == {
        date(2024, 1, 1): 1,
        date(2024, 1, 2): 2,
    }


def test_load_audit_deduplicates_redelivered_messages(spark, folder):
    valid_msg = make_message(topics.HOSTS.name, 1, {"host_id": 1})
    invalid_msg = make_message(topics.HOSTS.name, 2, {})
    write_feed(
        folder,
        TOPIC_MESSAGES,
        [valid_msg, valid_msg, invalid_msg, make_message("nobody.reads", 3, None)],
    )
    audit_df = consumers.topic_load_audit(spark, folder)
    assert_rows(audit_df, "accepted refused last_published_at", [(1, 1, day(2))])
