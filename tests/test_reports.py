"""Boundary tests for reports and measures, with hand-computed expected results."""

from datetime import timedelta
from decimal import Decimal

from opslake import tables
from opslake.operators import kpis
from opslake.options import DEFAULT_AS_OF as NOW
from opslake.plans import audits, dashboards, reports
from opslake.sources.landing import DIRECTORY_ENTRIES
from tests.helpers import (
    BASE_DN,
    assert_rows,
    at,
    make_directory_entry,
    make_df,
    write_feed,
)

SECOND = timedelta(seconds=1)


def days_ago(days):
    return NOW - timedelta(days=days)


def make_user(name, **columns):
    defaults = {"sam_account": name, "email": f"{name}@x", "enabled": True}
    return {**defaults, "is_service_account": False, **columns}


def make_license(user_id, sku_id, email, **columns):
    return {
        "user_id": user_id,
        "sku_id": sku_id,
        "email": email,
        "account_enabled": True,
    } | columns


def test_employee_master_selects_min_cloud_record_and_asset_tag(spark, estate):
    source = estate(
        users=[
            make_user("ann", display_name="Ann Lee"),
            make_user(
                "blank", display_name=" Ann", email=None, upn="Ann@X", department="Own"
            ),
            make_user("wild", display_name="%", email=None),
            make_user("svc", is_service_account=True),
        ],
        user_licenses=[
            make_license("2", "a", "ann@x", department="Second"),
            make_license("2", "b", "ann@x"),
            make_license("1", "b", "ann@x", department="First"),
            make_license("3", "a", None),
        ],
        laptops=[
            {"asset_tag": "LT-2", "assigned_to": "Ann Lee", "assigned_email": "ANN@x"},
            {"asset_tag": "LT-1", "assigned_to": "Ray, JOANNA"},
            {"assigned_to": "Ann"},
        ],
    )
    assert_rows(
        reports.employee_master(spark, source),
        "sam_account department license_count laptop_asset_tag",
        [
            ("ann", "First", 2, "LT-1"),
            ("blank", "Own", 2, None),
            ("wild", None, 0, None),
        ],
    )
    matched_by_email = reports.employee_master(spark, source, match="email")
    assert_rows(matched_by_email, "laptop_asset_tag", [("LT-2",), ("LT-2",), (None,)])
    assert_rows(
        reports.users_no_laptop(spark, source), "display_name", [(" Ann",), ("%",)]
    )
    assert_rows(
        reports.cloud_users_no_laptop(spark, source), "display_name", [(" Ann",)]
    )


def test_identity_gaps_are_listed_once_per_license(spark, estate):
    source = estate(
        users=[
            make_user("only", email=None),
            make_user("off", enabled=False),
            make_user("both"),
        ],
        user_licenses=[
            *(
                make_license(name, sku, f"{name}@x")
                for name in ("cloud", "off")
                for sku in "ab"
            ),
            make_license("both", "a", "both@x"),
            make_license("both", "b", "both@x", account_enabled=False),
            make_license("nameless", None, None),
        ],
    )
    cloud_only = "In Entra, not in AD"
    assert_rows(
        reports.identity_gap(spark, source),
        "email gap_type",
        [
            (None, "In AD, not in Entra"),
            (None, cloud_only),
            *[("cloud@x", cloud_only)] * 2,
        ],
    )
    disabled = ["Disabled in AD", "Disabled in AD", "Disabled in Entra"]
    statuses = ["AD-only — missing in Entra", *disabled, "Synced"]
    result = reports.identity_sync_status(spark, source)
    assert_rows(result, "sync_status", [(status,) for status in statuses])
    assert_rows(
        dashboards.directory_kpis(spark, source),
        "identity_gaps stale_accounts",
        [(4, 2)],
    )


def test_service_account_inactivity_thresholds_are_exclusive(spark, estate):
    status_by_logon = {
        None: "Active",
        days_ago(30): "Active",
        days_ago(30) - SECOND: "Inactive (>30d)",
        days_ago(90): "Inactive (>30d)",
        days_ago(90) - SECOND: "Stale (>90d)",
    }
    users = [
        make_user(str(time), is_service_account=True, last_logon=time)
        for time in status_by_logon
    ]
    result = reports.service_account_activity(spark, estate(users=users))
    assert_rows(result, "last_logon activity_status", list(status_by_logon.items()))


def test_ou_headcount_handles_missing_ous_and_escaped_commas(spark, estate):
    user_dns = ["CN=a,OU=Top,DC=x", "CN=b,OU=Gone,ou=top,DC=x", r"CN=c\,OU=Top,DC=x"]
    source = estate(
        ous=[
            {"distinguished_name": "OU=Top,DC=x"},
            {"distinguished_name": "OU=Empty,DC=x"},
        ],
        users=[make_user(dn, distinguished_name=dn) for dn in user_dns],
    )
    assert_rows(
        reports.ou_headcount(spark, source),
        "direct_users subtree_users",
        [(1, 2), (0, 0)],
    )


def test_manager_chains_detect_cycles(spark, estate):
    managers = {"top": "CN=nobody", "mid": "cn=TOP", "low": "CN=mid", "self": "CN=self"}
    users = [
        make_user(n, distinguished_name=f"CN={n}", manager_dn=dn)
        for n, dn in managers.items()
    ]
    assert_rows(
        reports.manager_chains(spark, estate(users=users)),
        "sam_account top_account depth cyclic direct_reports total_reports",
        [
            ("top", "top", 0, False, 1, 2),
            ("mid", "top", 1, False, 1, 1),
            ("low", "top", 2, False, 0, 0),
            ("self", None, None, True, 1, None),
        ],
    )


def test_transitive_members_use_latest_export_and_allow_cycles(spark, folder):
    a, b, ann = (f"cn={name},{BASE_DN}".lower() for name in ("a", "b", "ann"))
    exports = [
        make_directory_entry("CN=a", "group", member=["CN=gone"]),
        make_directory_entry(
            "CN=A", "group", exported=2, member=[b.upper(), b, "", None]
        ),
        make_directory_entry("CN=b", "group", member=[a, ann]),
    ]
    write_feed(folder, DIRECTORY_ENTRIES, exports)
    direct_members = [(a, b, 1, True), (b, a, 1, True), (b, ann, 1, False)]
    assert_rows(
        reports.transitive_members(spark, folder),
        "group_dn member_dn depth is_group",
        [*direct_members, (a, a, 2, True), (a, ann, 2, False), (b, b, 2, True)],
    )


def test_role_lineage_counts_distinct_users_per_hierarchy(spark, estate):
    parents = {"root": "unknown", "child": "root", "lone": None, "loop": "loop"}
    assignments = [("u", "root"), ("u", "child"), ("v", "child"), ("w", "loop")]
    source = estate(
        roles=[
            {"role_id": role, "parent_role_id": parent}
            for role, parent in parents.items()
        ],
        role_assignments=[
            {"user_id": user_id, "role_id": role} for user_id, role in assignments
        ],
    )
    assert_rows(
        reports.role_lineage(spark, source),
        "role_id root_role_id depth family_users",
        [
            ("root", "root", 0, 2),
            ("child", "root", 1, 2),
            ("lone", "lone", 0, 0),
            ("loop", None, None, None),
        ],
    )


def test_shared_email_does_not_cause_join_fan_out(spark, estate):
    source = estate(
        users=[
            make_user("a", department="First"),
            make_user("b", email="a@x", department="Second"),
        ],
        user_licenses=[
            make_license("1", sku, "a@x", friendly_name="Suite") for sku in "xy"
        ],
        laptops=[
            {"asset_tag": tag, "assigned_email": "A@x"} for tag in ("b", "B", "b", None)
        ],
        tickets=[
            {"requester_email": "A@X", "created_time": time} for time in (NOW, None)
        ],
    )
    assert_rows(
        reports.employee_footprint(spark, source),
        "license_names laptop_tags role_count ticket_count last_ticket_at",
        [(["Suite"], ["B", "b"], 0, 2, NOW)] * 2,
    )
    assert_rows(
        dashboards.kpis_by_department(spark, source),
        "department headcount licenses tickets laptops sla_compliance_pct",
        [("First", 1, 2, 2, 4, 100.0), ("Second", 1, 0, 0, 0, 0.0)],
    )


def test_rankings_break_ties(spark, estate):
    unmatched_tickets = [(3, NOW), (2, NOW), (9, None), (1, days_ago(1))]
    source = estate(
        laptops=[{"model": model} for model in ("z", "z", "b", "B", None, None, None)],
        tickets=[
            {"ticket_id": n, "created_time": t, "requester_email": ""}
            for n, t in unmatched_tickets
        ],
    )
    assert_rows(
        reports.top_models(spark, source, k=2), "model_rank model", [(1, "z"), (2, "B")]
    )
    assert_rows(
        audits.check_stale_tickets(spark, source, k=2), "ticket_id", [(9,), (2,)]
    )


def test_warranty_expiry_window_includes_today_and_day_90(spark, estate):
    laptops = [
        {"warranty_expiry": days_ago(-days).date()} for days in (-1, 0, 90, 91)
    ] + [{}]
    summary = reports.laptops_summary(spark, estate(laptops=laptops))
    assert_rows(summary, "device_count expired_warranty expiring_90d", [(5, 1, 2)])


def test_asset_tag_matches_with_and_without_hyphens(spark, estate):
    source = estate(
        laptops=[{"asset_tag": tag} for tag in ("LT-1", "LT-2", "LT2", "LT3", None)],
        computers=[
            {"computer_name": name, "enabled": name != "LT1"}
            for name in ("lt-1", "LT1", "lt2", "LT-3")
        ],
    )
    assert_rows(
        reports.asset_directory_match(spark, source),
        "asset_tag ad_computer_name match_status",
        [
            ("LT-1", "lt-1", "Matched"),
            ("LT-1", "LT1", "Disabled in AD"),
            ("LT-2", "lt2", "Matched"),
            ("LT2", "lt2", "Matched"),
            ("LT3", None, "No AD record"),
            (None, None, "No AD record"),
        ],
    )


def test_sla_report_and_kpis_handle_nulls_and_hours_differently(spark, estate):
    timestamps = {
        "created_time": at("2024-01-01 10:59"),
        "resolved_time": at("2024-01-01 11:01"),
    }
    flags = [True, False, None]
    source = estate(
        tickets=[
            {"technician": "t", "sla_violated": flag, **timestamps} for flag in flags
        ]
    )
    assert_rows(
        reports.sla_by_technician(spark, source),
        "total_tickets sla_pct avg_resolution_hours",
        [(3, Decimal("33.33"), Decimal("0.03"))],
    )
    assert_rows(
        dashboards.ticket_kpis(spark, source),
        "sla_compliance_pct avg_resolution_hours tickets_this_month",
        [(200 / 3, 1.0, 3)],
    )


def test_active_problem_is_listed_once_per_matching_host(spark, estate):
    active_problem = {"status": "PROBLEM", "host_technical": "", "host_name": "web"}
    source = estate(
        problems=[
            active_problem | {"problem_id": 1, "clock": NOW + 180 * SECOND},
            active_problem | {"problem_id": 2, "host_technical": "WEB"},
            active_problem | {"problem_id": 3, "status": "RESOLVED"},
        ],
        hosts=[{"host_id": host_id, "hostname": "web"} for host_id in "ab"],
    )
    assert_rows(
        reports.active_problems(spark, source),
        "problem_id host_id age_seconds age_hours",
        [
            (1, "a", -180, Decimal("-0.1")),
            (1, "b", -180, Decimal("-0.1")),
            (2, None, None, None),
        ],
    )


def test_correlation_handles_cutoff_day_and_days_without_tickets(spark, estate):
    cutoff = days_ago(30)
    source = estate(
        tickets=[
            {"created_time": time}
            for time in (cutoff - SECOND, days_ago(31), days_ago(1), None)
        ],
        problems=[
            {"clock": time}
            for time in (cutoff - SECOND, cutoff, days_ago(5), days_ago(6), None)
        ],
        devices=[{"protection_status": "Critical"}, {"protection_status": "critical"}],
    )
    assert_rows(
        reports.ticket_alert_correlation(spark, source),
        "day tickets_created alerts critical_devices",
        [(cutoff.date(), 1, 1, 1), (days_ago(1).date(), 1, 0, 1), (None, 0, 2, 1)],
    )
    filled_df = reports.ticket_alert_correlation(spark, source, fill_days=True)
    assert_rows(filled_df, "day", [(days_ago(days).date(),) for days in (30, 6, 5, 1)])


def test_av_coverage_passes_if_any_matching_device_is_up_to_date(spark, estate):
    av_dates = [
        ("OK", days_ago(9)),
        ("ok", days_ago(3)),
        ("old", days_ago(3) - SECOND),
        ("undated", None),
    ]
    source = estate(
        computers=[
            {"computer_name": name} for name in ("ok", "old", "undated", "none")
        ],
        devices=[
            {"device_name": name, "av_bases_date": time} for name, time in av_dates
        ],
    )
    findings = audits.check_av_coverage(spark, source)
    assert_rows(
        findings, "computer_name finding", [("old", "outdated"), ("none", "missing")]
    )


def test_license_matrix_is_dense_and_sorts_null_products_last(spark, estate):
    source = estate(
        skus=[{"sku_id": "a", "friendly_name": "Z"}, {"sku_id": "b"}, {"sku_id": "c"}],
        user_licenses=[
            make_license("1", "a", "", department="One"),
            *(
                make_license("2", sku, "", department="Two")
                for sku in ("b", "c", "unknown")
            ),
        ],
    )
    assert_rows(
        reports.department_license_matrix(spark, source),
        "department products total",
        [("One", [["Z", 1], [None, 0]], 1), ("Two", [["Z", 0], [None, 1]], 1)],
    )


def test_protection_status_comes_from_most_recently_seen_device(spark, estate):
    last_seen = [("1", None), ("3", NOW), ("2", NOW), ("0", days_ago(1))]
    devices = [
        {
            "device_id": device_id,
            "device_name": "PC",
            "protection_status": device_id,
            "last_visible": time,
        }
        for device_id, time in last_seen
    ]
    source = estate(computers=[{"computer_name": "pc"}], devices=devices)
    posture = reports.device_security_posture(spark, source)
    assert_rows(
        posture, "protection_status in_monitoring active_alerts", [("2", False, 0)]
    )


def test_filters_apply_to_measures_and_propagate_in_one_direction(spark, estate):
    source = estate(
        users=[make_user("a", department="SALES"), make_user("b", department="Legal")],
        tickets=[
            {"requester_email": email, "status": "open"}
            for email in ("A@x", "b@x", None)
        ],
        devices=[{"device_name": "unknown"}],
        skus=[{"sku_id": "hidden", "enabled_units": 5}],
    )
    filters = {"employees": {"department": "Sales"}, "skus": {"sku_id": "none"}}
    filtered_tables = dashboards.sliced_tables(spark, source, filters=filters)
    assert_rows(dashboards.ticket_kpis(spark, filtered_tables), "open_tickets", [(1,)])
    assert_rows(filtered_tables[tables.USERS], "sam_account", [("a",)])
    assert_rows(dashboards.license_kpis(spark, filtered_tables), "purchased", [(0,)])
    assert filtered_tables[tables.DEVICES].count() == 1


def test_measures_can_be_grouped(spark, estate):
    hosts = [("a", "Available"), ("a", "Unknown"), (None, "Unavailable")]
    source = estate(
        hosts=[{"host_group": group, "available": state} for group, state in hosts],
        tickets=[{"site": "a", "status": "Open"}, {"site": "b"}],
    )
    by_host_group = kpis.evaluate(
        source[tables.HOSTS], kpis.host_measures(), by=["host_group"]
    )
    assert_rows(
        by_host_group, "host_group host_availability_pct", [("a", 50.0), (None, 0.0)]
    )
    by_site = dashboards.ticket_kpis(spark, source, by=["site"])
    assert_rows(by_site, "site open_tickets", [("a", 1), ("b", 0)])


def test_kpi_status_is_yellow_at_threshold_boundaries(spark):
    status_by_value = {84.99: "green", 85.0: "yellow", 95.0: "yellow", 95.01: "red"}
    values_df = make_df(
        spark,
        "utilization_pct double",
        [{"utilization_pct": v} for v in status_by_value],
    )
    result = kpis.kpi_status(
        values_df, {"utilization_pct": kpis.THRESHOLDS["utilization_pct"]}
    )
    assert_rows(result, "measure_value status", list(status_by_value.items()))


def test_overview_returns_one_row_of_zeros_for_empty_tables(spark, estate):
    overview = dashboards.executive_overview(spark, estate())
    assert_rows(overview, " ".join(overview.columns), [(0,) * 7])
