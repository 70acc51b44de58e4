"""Tests for the directory and API loads, using handwritten inputs and expected results."""

import json
from decimal import Decimal

import pytest

from opslake import tables
from opslake.plans import api_loads, reports
from opslake.sources import landing as feeds
from opslake.sources.figures import read_metrics
from opslake.streaming import consumers
from tests.helpers import (
    BASE_DN,
    assert_rows,
    assert_same_rows,
    at,
    to_multiset,
    run_duckdb_query,
    day,
    make_directory_entry,
    write_feed,
    make_message,
    make_page,
    read_feed,
    settings,
)


def read_quarantine(store, job_name):
    return store.read(tables.quarantine_table(job_name))


def test_user_upsert_keeps_original_ou_and_overwrites_with_nulls(spark, folder, store):
    entries = [
        make_directory_entry(
            "CN=Ann,OU=Dev", sam_account_name="ann", title="Lead", mail="Ann@X.example"
        ),
        make_directory_entry(
            "CN=Ann,OU=Service Accounts",
            exported=2,
            sam_account_name="ann",
            mail="",
            user_principal_name="UPN@x.example",
            user_account_control="66066",
        ),
        make_directory_entry(
            "CN=Ann2", sam_account_name="ANN", user_account_control="junk"
        ),
        make_directory_entry("CN=Nameless", sam_account_name=""),
        make_directory_entry("CN=Far", sam_account_name="far")
        | {"dn": "CN=Far,DC=other,DC=example"},
    ]
    write_feed(folder, feeds.DIRECTORY_ENTRIES, entries * 2)
    assert_rows(
        api_loads.sync_directory_users(spark, folder, store),
        "sam_account ou title email enabled locked_out pwd_no_expire is_service_account",
        [
            ("ann", "Dev", None, "upn@x.example", False, True, False, True),
            ("ANN", None, None, None, True, False, False, False),
        ],
    )
    (quarantined_row,) = read_quarantine(store, "ad_users").collect()
    assert (
        json.loads(quarantined_row.origin)["distinguished_name"]
        == f"CN=Nameless,{BASE_DN}"
    )
    assert api_loads.directory_user_records(spark, folder).count() == 4


def test_user_profile_lookup_is_case_insensitive_and_uses_latest_export(spark, folder):
    entries = [
        make_directory_entry("CN=Old", sam_account_name="ann"),
        make_directory_entry(
            "CN=New", exported=2, sam_account_name="ANN", member_of=["CN=Staff,DC=x"]
        ),
    ]
    write_feed(folder, feeds.DIRECTORY_ENTRIES, entries)
    assert_rows(
        reports.user_profiles(spark, folder, accounts=["Ann", "nobody"]),
        "username found distinguished_name group_names",
        [("ann", True, f"CN=New,{BASE_DN}", ["Staff"]), ("nobody", False, None, None)],
    )


def test_group_upsert_uses_latest_type_and_members(spark, folder, store):
    entries = [
        make_directory_entry(
            "CN=g,OU=A",
            "group",
            cn="g",
            group_type="2",
            member_of=["cn=Up,DC=x", "plain"],
        ),
        make_directory_entry(
            "CN=g,OU=B",
            "group",
            cn="g",
            group_type="-2147483640",
            member=["CN=a", "CN=b"],
        ),
        make_directory_entry("CN=h", "group", cn="h", group_type="16"),
        make_directory_entry("CN=i", "group", cn="i", group_type="junk"),
    ]
    write_feed(folder, feeds.DIRECTORY_ENTRIES, entries)
    api_loads.sync_directory_groups(spark, folder, store)
    assert_rows(
        store.read(tables.GROUPS, extras=True),
        "group_name group_type member_count member_dns parent_groups ou",
        [
            ("g", "Universal Security", 2, ["CN=a", "CN=b"], ["Up", "plain"], "A"),
            ("h", "16", 0, [], [], None),
            ("i", "0", 0, [], [], None),
        ],
    )


def test_ou_hierarchy_is_parsed_from_dn_and_sorted_by_depth(spark, folder, store):
    rdns = [r"OU=R\, D,ou=Staff", "OU=Zoo", "CN=Odd"]
    write_feed(
        folder,
        feeds.DIRECTORY_ENTRIES,
        [make_directory_entry(rdn, "organizationalUnit") for rdn in rdns],
    )
    assert_rows(
        api_loads.sync_directory_ous(spark, folder, store),
        "depth path parent_dn",
        [
            (2, r"Staff > R\, D", f"ou=Staff,{BASE_DN}"),
            (1, "Zoo", BASE_DN),
            (0, "", BASE_DN),
        ],
    )
    assert [row.depth for row in store.read(tables.OU_TREE).collect()] == [0, 1, 2]


def test_malformed_pages_and_invalid_ids_are_quarantined(spark, folder, store):
    valid_body = '{"requests": [{"id": "1"}]}'
    # Synthetic response bodies, deliberately malformed.
    malformed = [
        None,
        "",
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        f"[{valid_body}]",
        "<html>",
        "null",
    ]
    malformed += [
        valid_body + suffix
        for suffix in (',"x":1', ',"complete":true} junk', ',{}],"x":[1', ",{}")
    ]
    bodies = [*malformed, "{'requests': []}", '{"error": {}}', '{"requests": []}']
    bodies.append(
        '{"requests": [null, 5, {"id": 1.5}, {"id": "9223372036854775808"}, {"id": 2}]}'
    )
    write_feed(
        folder,
        feeds.TICKET_PAGES,
        [make_page(n, body) for n, body in enumerate(bodies, start=1)],
    )

    for _ in range(2):
        assert_rows(api_loads.sync_tickets(spark, folder, store), "ticket_id", [(2,)])
    expected_reasons = (
        [("unreadable_page",)] * 13 + [("error_page",)] + [("bad_id",)] * 4
    )
    assert_rows(read_quarantine(store, "sdp_tickets"), "reason", expected_reasons)


def test_ticket_upsert_keeps_first_created_time_and_latest_raw_record(
    spark, folder, store
):
    first_record = {
        "id": 170000000000000001,
        "created_time": {"value": "1500"},
        "status": "Open",
    }
    latest_record = {
        "id": "170000000000000001",
        "subject": " naïve\n",
        "created_time": {"value": 9},
        "resolved_time": 5,
        "closed_time": {"value": "253402300800000"},
        "group": {"name": "Desk"},
        "is_overdue": None,
    }
    pages = [
        make_page(2, {"requests": [first_record, latest_record]}),
        make_page(1, {"requests": [first_record]}),
    ]
    write_feed(folder, feeds.TICKET_PAGES, pages)
    assert_rows(
        api_loads.sync_tickets(spark, folder, store),
        "subject status support_group created_time resolved_time closed_time sla_violated "
        "is_first_response_overdue",
        [
            (
                " naïve\n",
                None,
                "Desk",
                at("1970-01-01 00:00:01.5"),
                None,
                None,
                None,
                False,
            )
        ],
    )
    assert (
        json.loads(store.read(tables.TICKETS, extras=True).first().source_raw)
        == latest_record
    )


def test_role_ids_are_case_insensitive_and_empty_names_are_quarantined(
    spark, folder, store
):
    nested_field = {"iscustomizable": {"Value": False}}
    records = [
        {"roleid": "aa", "name": "Old", "ismanaged": True},
        {"roleid": "AA", "name": "New", "_parentroleid_value": "B", **nested_field},
        {"roleid": "aa", "name": ""},
    ]
    write_feed(
        folder, feeds.ODATA_PAGES, [make_page(1, {"value": records}, entity="roles")]
    )
    assert_rows(
        api_loads.sync_crm_roles(spark, folder, store),
        "role_id role_name is_managed is_customizable parent_role_id is_inherited",
        [("aa", "New", None, False, "b", False)],
    )
    assert (
        json.loads(read_quarantine(store, "dynamics_roles").first().payload)
        == records[2]
    )


def test_skus_can_be_oversubscribed(spark, folder):
    def make_sku(sku_id, consumed, enabled):
        units = {"consumedUnits": consumed, "prepaidUnits": {"enabled": enabled}}
        return {"skuId": sku_id, "skuPartNumber": sku_id.upper(), **units}

    records = [make_sku("a", 12, 10), make_sku("b", 3, None), make_sku("c", 1, 800)]
    write_feed(
        folder,
        feeds.ODATA_PAGES,
        [make_page(1, {"value": records}, entity="subscribedSkus")],
    )
    write_feed(folder, feeds.SKU_NAMES, [{"sku_id": "a", "friendly_name": "Suite"}])
    assert_rows(
        api_loads.sync_license_skus(spark, folder),
        "friendly_name available_units utilization_pct service_plans",
        [("Suite", -2, 120, []), ("B", -3, 0, []), ("C", 799, Decimal("0.13"), [])],
    )


def make_account(user_id, fetched_day, *sku_ids, name="Name@x.example"):
    assigned_licenses = [{"sku_id": sku_id} for sku_id in sku_ids]
    return {
        "user_id": user_id,
        "fetched_at": day(fetched_day),
        "user_principal_name": name,
        "assigned_licenses": assigned_licenses,
    }


def test_placeholder_is_removed_when_later_batch_assigns_license(spark, folder, store):
    write_feed(folder, feeds.SKU_NAMES, [])
    accounts = [
        make_account("u", 1),
        make_account("v", 1, "", None),
        make_account("w", 1, "s"),
    ]
    write_feed(folder, feeds.CLOUD_USERS, accounts)
    api_loads.sync_user_licenses(spark, folder, store)

    later_batch_dir = f"{folder}/later"
    write_feed(later_batch_dir, feeds.SKU_NAMES, [])
    write_feed(
        later_batch_dir,
        feeds.CLOUD_USERS,
        [make_account("u", 2, "s", "s"), make_account("w", 2)],
    )
    expected = [
        ("u", "s", "Name@x.example"),
        ("v", "No License", "name@x.example"),
        ("w", "s", "Name@x.example"),
    ]
    licenses_df = api_loads.sync_user_licenses(spark, later_batch_dir, store)
    assert_rows(licenses_df, "user_id friendly_name upn", expected)
    store.compact(tables.USER_LICENSES)
    assert_rows(store.read(tables.USER_LICENSES), "user_id friendly_name upn", expected)


def test_direct_license_load_counts_unlicensed_accounts(spark, folder, store):
    write_feed(folder, feeds.SKU_NAMES, [])
    write_feed(
        folder,
        feeds.ODATA_PAGES,
        [make_page(1, {"value": [{"skuId": "s"}]}, entity="subscribedSkus")],
    )
    accounts = [
        make_account("u", 1, "s", name=None),
        make_account("v", 1, ""),
        make_account("w", 1),
    ]
    write_feed(folder, feeds.CLOUD_USERS, accounts * 2)
    assert_rows(
        api_loads.load_licenses_direct(spark, folder, store),
        "user_id email",
        [("u", "")],
    )
    assert store.read(tables.SKUS).count() == 1
    assert ("skipped as unlicensed", 2) in to_multiset(
        read_metrics(store), "figure", "value"
    )


def test_sync_and_direct_problem_loads_select_different_hosts_and_polls(
    spark, folder, store
):
    hosts = [{"name": "First", "host": "a"}, {"name": "Last", "host": "b"}]
    trigger = {"triggerid": "t", "description": "Down", "hosts": hosts}
    pages = [
        make_page(1, {"result": [trigger]}, rpc_method="trigger.get"),
        make_page(
            2, {"result": [{"triggerid": "t"}], "error": {}}, rpc_method="trigger.get"
        ),
    ]
    poll = {
        "eventid": 1,
        "objectid": "t",
        "name": "Own",
        "fetched_at": day(1),
        "r_eventid": "0",
    }
    recovery = {"r_clock": "40", "r_eventid": "7"}
    polls = [
        poll | {"severity": "2", "clock": "50"},
        poll | {"fetched_at": day(2), "severity": "9", "clock": "60", **recovery},
        poll | {"eventid": 2, "objectid": "unknown", "severity": "x", "clock": "0"},
    ]
    write_feed(folder, feeds.RPC_PAGES, pages)
    write_feed(folder, feeds.MONITOR_PROBLEMS, polls)
    assert_rows(
        api_loads.sync_problems(spark, folder, store),
        "host_name problem_name severity status clock duration_seconds",
        [
            ("First", "Down", "Warning", "RESOLVED", at("1970-01-01 00:00:50"), -20),
            ("", "Own", "Not classified", "PROBLEM", None, None),
        ],
    )
    assert_rows(
        api_loads.load_problems_direct(spark, folder, store),
        "host_name problem_name severity started_at",
        [
            ("b", "Own", "Unknown", at("1970-01-01 00:01")),
            ("", "Own", "Not classified", at("1970-01-01")),
        ],
    )
    assert_rows(read_quarantine(store, "zabbix_triggers"), "reason", [("error_page",)])


def test_problems_join_latest_trigger_regardless_of_batch_order(spark, folder, store):
    def load_batch(batch_id, host=None, event_ids=()):
        trigger = {
            "triggerid": "t",
            "hosts": [{"name": host}],
            "description": f"on {host}",
        }
        pages = (
            [make_page(batch_id, {"result": [trigger]}, rpc_method="trigger.get")]
            if host
            else []
        )
        polls = [
            {"eventid": n, "objectid": "t", "fetched_at": day(1)} for n in event_ids
        ]
        batch_dir = f"{folder}/{batch_id}"
        write_feed(batch_dir, feeds.RPC_PAGES, pages)
        write_feed(batch_dir, feeds.MONITOR_PROBLEMS, polls)
        return api_loads.sync_problems(spark, batch_dir, store)

    load_batch(1, event_ids=[1])
    assert_rows(load_batch(3, "h1"), "host_name", [("h1",)])
    assert_rows(load_batch(4, event_ids=[2]), "host_name", [("h1",)] * 2)
    load_batch(5, "h2", event_ids=[1])
    store.compact(tables.PROBLEMS)
    assert_rows(
        load_batch(2, "outdated"), "host_name problem_name", [("h2", "on h2")] * 2
    )


def test_sku_rename_propagates_and_revoked_license_is_reported(spark, folder, store):
    batches = {
        "Old": [
            make_account("u", 1, "s"),
            make_account("v", 1, "s", "t"),
            make_account("v", 5, "t"),
        ],
        "New": [make_account("v", 2, "s"), make_account("v", 3)],
    }
    for name, accounts in batches.items():
        write_feed(
            f"{folder}/{name}",
            feeds.SKU_NAMES,
            [{"sku_id": "s", "friendly_name": name}],
        )
        write_feed(f"{folder}/{name}", feeds.CLOUD_USERS, accounts)
        stored_df = api_loads.sync_user_licenses(spark, f"{folder}/{name}", store)
    assert_rows(
        stored_df, "user_id friendly_name", [("u", "New"), ("v", "New"), ("v", "t")]
    )
    assert_rows(
        reports.revoked_licenses(spark, store),
        "user_id friendly_name last_held_at missing_since",
        [("v", "New", day(2), day(3))],
    )


def test_api_page_updates_consumed_ticket_despite_strict_duplicate_key_config(
    spark, folder, store
):
    # Synthetic records with duplicate JSON keys and invalid values.
    payload = b'{"ticket_id":1,"status":"x","status":"Open","is_overdue":7,"priority":{"a":1}}'
    write_feed(
        folder, feeds.TOPIC_MESSAGES, [make_message("sdp.tickets.raw", 1, payload)]
    )
    strict_conf = {"spark.sql.variant.allowDuplicateKeys": "false"}
    with settings(spark, strict_conf):
        consumed_df = consumers.consume_ticket_topic(spark, folder, store)
    assert_rows(consumed_df, "status is_overdue priority", [("Open", None, None)])

    write_feed(
        folder,
        feeds.TICKET_PAGES,
        [make_page(1, '{"requests":[{"id":1,"id":1,"status":"Closed"}]}')],
    )
    with settings(spark, strict_conf):
        assert_rows(
            api_loads.sync_tickets(spark, folder, store), "status", [("Closed",)]
        )


def test_group_rosters_span_batches_and_distinguish_groups_with_same_name(
    spark, folder, store
):
    def make_dn(rdn):
        return f"{rdn},{BASE_DN}".lower()

    batches = [
        [
            make_directory_entry("CN=Ann", sam_account_name="ann"),
            make_directory_entry(
                "CN=Sub", "group", cn="Sub", member=[f"CN=ANN,{BASE_DN}"]
            ),
            make_directory_entry(
                "CN=Ops,OU=A", "group", 2, cn="Ops", member=[f"CN=Sub,{BASE_DN}"]
            ),
        ],
        [
            make_directory_entry("CN=Ops,OU=A", "group", cn="Gone"),
            make_directory_entry("CN=Ops,OU=B", "group", cn="OPS"),
        ],
    ]
    for batch_id, entries in enumerate(batches):
        write_feed(f"{folder}/{batch_id}", feeds.DIRECTORY_ENTRIES, entries)
        api_loads.sync_directory_groups(spark, f"{folder}/{batch_id}", store)
    api_loads.sync_directory_users(spark, f"{folder}/0", store)
    assert_rows(
        reports.group_rosters(spark, store, groups=["ops", "Ops", "Gone"]),
        "requested_name group_dn member_dn depth sam_account",
        [
            ("ops", make_dn("CN=Ops,OU=A"), make_dn("CN=Sub"), 1, None),
            ("ops", make_dn("CN=Ops,OU=A"), make_dn("CN=Ann"), 2, "ann"),
            ("ops", make_dn("CN=Ops,OU=B"), None, None, None),
            ("gone", None, None, None, None),
        ],
    )


def test_direct_host_load_does_not_update_existing_hosts(spark, folder, store):
    existing_host = {"hostid": "1", "status": "0", "available": "1", "inventory": []}
    write_feed(
        folder,
        feeds.RPC_PAGES,
        [make_page(2, {"result": [existing_host]}, rpc_method="host.get")],
    )
    assert_rows(
        api_loads.sync_hosts(spark, folder, store), "status os", [("Monitored", "")]
    )

    new_host = {"hostid": "2", "groups": [{"name": "A"}, {}, {"name": "B"}]}
    records = [existing_host | {"available": "2"}, new_host, new_host | {"status": "0"}]
    write_feed(
        folder,
        feeds.RPC_PAGES,
        [make_page(3, {"result": records}, rpc_method="host.get")],
    )
    assert_rows(
        api_loads.load_hosts_direct(spark, folder, store),
        "host_id status available host_groups",
        [("1", "Monitored", "Available", ""), ("2", "Disabled", "Unknown", "A, B")],
    )


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (api_loads.sync_directory_users, feeds.DIRECTORY_ENTRIES),
        (api_loads.sync_directory_computers, feeds.DIRECTORY_ENTRIES),
        (api_loads.sync_role_assignments, feeds.ODATA_PAGES),
        (api_loads.sync_tickets, feeds.TICKET_PAGES),
        (api_loads.sync_hosts, feeds.RPC_PAGES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_out_of_order_batches_produce_same_result(
    spark, small_feeds, folder, store, job, feed
):
    rows = read_feed(small_feeds, feed)
    midpoint = len(rows) // 2
    for name, batch in {"late": rows[midpoint:], "early": rows[:midpoint]}.items():
        write_feed(f"{folder}/{name}", feed, batch)
        stored_df = job(spark, f"{folder}/{name}", store)
    assert_same_rows(stored_df, run_duckdb_query(small_feeds, job.__name__))
