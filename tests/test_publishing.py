"""Tests for publishing and consuming topic messages."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from opslake import tables, topics
from opslake.plans import publishing
from opslake.sources import kafka
from opslake.sources import landing as feeds
from opslake.sources.figures import read_metrics
from opslake.sources.landing import TOPIC_MESSAGES, Landing
from opslake.streaming import consumers
from opslake.streaming.forwarding import forward_to_kafka
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    at,
    to_multiset,
    run_duckdb_query,
    day,
    make_directory_entry,
    make_df,
    write_feed,
    make_page,
    read_feed,
)


def test_published_messages_build_the_same_tables_as_direct_loads(
    spark, small_feeds, store
):
    publishing.publish_directory(spark, small_feeds, store)
    publishing.publish_tickets(spark, small_feeds, store, days=None)
    publishing.publish_crm_roles(spark, small_feeds, store)
    jobs_by_topic = {
        topics.USERS: "sync_directory_users",
        topics.GROUPS: "sync_directory_groups",
        topics.OUS: "sync_directory_ous",
        topics.COMPUTERS: "sync_directory_computers",
        topics.TICKETS: "sync_tickets",
        topics.ROLE_ASSIGNMENTS: "sync_role_assignments",
    }
    consumers.consume(store.root, store, [*jobs_by_topic, topics.ROLES])
    # Messages preserve the CRM's original casing of the business unit ID.
    roles = store.read(tables.ROLES).withColumn(
        "business_unit", F.lower("business_unit")
    )
    assert_same_rows(roles, run_duckdb_query(small_feeds, "sync_crm_roles"))
    for topic, job_name in jobs_by_topic.items():
        assert_same_rows(
            store.read(topic.table), run_duckdb_query(small_feeds, job_name)
        )


def test_license_messages_are_applied_in_source_order(
    spark, small_feeds, folder, store
):
    for batch in ("late", "early"):
        write_feed(
            f"{folder}/{batch}",
            feeds.SKU_NAMES,
            read_feed(small_feeds, feeds.SKU_NAMES),
        )
        for feed in (feeds.ODATA_PAGES, feeds.CLOUD_USERS):
            rows = read_feed(small_feeds, feed).sort_by("fetched_at")
            middle = len(rows) // 2
            write_feed(
                f"{folder}/{batch}",
                feed,
                rows[middle:] if batch == "late" else rows[:middle],
            )
        publishing.publish_licenses(spark, f"{folder}/{batch}", store)
        consumers.consume_license_topics(spark, store.root, store)
    assert_same_rows(
        store.read(tables.SKUS), run_duckdb_query(small_feeds, "sync_license_skus")
    )
    assert_same_rows(
        store.read(tables.USER_LICENSES),
        run_duckdb_query(small_feeds, "sync_user_licenses"),
    )


def test_monitoring_messages_contain_the_full_record(spark, folder):
    trigger = {
        "triggerid": "t",
        "description": "Down",
        "hosts": [{"name": "Web", "host": "w"}],
    }
    host = {
        "hostid": "7",
        "host": "w",
        "status": "0",
        "interfaces": [{"ip": "192.0.2.1"}],
    }
    responses = {"trigger.get": trigger, "host.get": host}
    pages = [
        make_page(n, {"result": [responses[m]]}, rpc_method=m)
        for n, m in enumerate(responses, 1)
    ]
    write_feed(folder, feeds.RPC_PAGES, pages)
    event = {
        "eventid": 1,
        "objectid": "t",
        "severity": "4",
        "clock": str(int(day(30).timestamp())),
    }
    write_feed(folder, feeds.MONITOR_PROBLEMS, [event | {"fetched_at": day(30)}])
    rows = publishing.publish_monitoring(spark, folder).collect()
    payloads = {row.msg_key: json.loads(row.msg_value).items() for row in rows}
    expected_problem = {
        "object_id": "t",
        "problem_name": "Down",
        "severity": "High",
        "recovered_at": None,
    }
    assert (
        payloads["1"]
        >= (expected_problem | {"clock": "2024-01-30T00:00:00.000000Z"}).items()
    )
    expected_host = {"hostname": "w", "status": "Monitored", "ip_address": "192.0.2.1"}
    assert payloads["7"] >= expected_host.items()


def test_offsets_increase_in_export_order_without_scanning_the_log(
    spark, folder, store, monkeypatch
):
    original_read, scanned_feeds = Landing.read, []
    monkeypatch.setattr(
        Landing,
        "read",
        lambda self, feed: scanned_feeds.append(feed) or original_read(self, feed),
    )
    exports = [
        make_directory_entry("CN=a", exported=n, sam_account_name="svc-a")
        for n in (3, 1, 2, 1)
    ]
    write_feed(
        folder,
        feeds.DIRECTORY_ENTRIES,
        [*exports, make_directory_entry("CN=pc", "computer")],
    )
    for _ in range(2):
        published = publishing.publish_directory(
            spark, folder, store, only=["users", "computers"]
        )
        assert_rows(published, "msg_key", [("svc-a",)] * 3 + [("",)])
    assert TOPIC_MESSAGES not in scanned_feeds

    log_df = (
        Landing(spark, store.root).read(TOPIC_MESSAGES).filter("topic = 'ad.users.raw'")
    )
    sorted_messages = log_df.orderBy("msg_offset").collect()
    ingestion_dates = [
        json.loads(row.msg_value)["_ingested_at"][:10] for row in sorted_messages
    ]
    assert ingestion_dates == ["2024-01-01", "2024-01-02", "2024-01-03"] * 2
    assert len({row.partition_no for row in sorted_messages}) == 1
    assert (
        len(list(Path(store.root).glob("topic_messages.parquet/run-*/output=*"))) == 4
    )
    metrics = to_multiset(read_metrics(store), "figure", "value")
    assert metrics["service accounts", 3] == metrics["enabled computers", 1] == 2


def test_dry_run_writes_nothing(spark, folder, store):
    write_feed(
        folder,
        feeds.DIRECTORY_ENTRIES,
        [make_directory_entry("OU=a", "organizationalUnit")] * 2,
    )
    messages = publishing.publish_directory(
        spark, folder, store, only="ous", dry_run=True
    )
    (message,) = messages.collect()
    assert json.loads(message.msg_value)["description"] is None
    assert not Path(store.root).exists()


def test_unknown_entity_raises_error_with_its_name(spark, folder):
    with pytest.raises(ValueError, match="printers"):
        publishing.publish_directory(spark, folder, only=["printers"])


def test_publishes_tickets_strictly_after_cutoff_regardless_of_id(spark, folder, store):
    cutoff = int(at("2024-01-24 12:00").timestamp() * 1000)
    records = [
        {"id": 1, "created_time": {"value": cutoff}},
        {"id": "junk", "created_time": {"value": cutoff + 1}},
        {"subject": "undated"},
    ]
    write_feed(
        folder,
        feeds.TICKET_PAGES,
        [make_page(1, {"requests": records})] * 2 + [make_page(2, None)],
    )
    (recent,) = publishing.publish_tickets(spark, folder, store).collect()
    assert (recent.record_no, recent.msg_key) == (2, "junk")
    assert json.loads(json.loads(recent.msg_value)["source_raw"]) == records[1]
    all_messages = publishing.publish_tickets(spark, folder, store, days=0)
    assert_rows(all_messages, "msg_key", [("1",), ("junk",), (None,)])
    assert store.read(tables.quarantine_table("publish_sdp_tickets")).count() == 1


def test_latest_problems_are_selected_by_numeric_event_id(spark, folder):
    clock = str(int(day(30).timestamp()))
    events = [
        {"eventid": n, "fetched_at": day(30), "clock": clock} for n in (9, 10, 100)
    ]
    write_feed(folder, feeds.MONITOR_PROBLEMS, events)
    write_feed(folder, feeds.RPC_PAGES, [])
    latest_df = publishing.publish_monitoring(spark, folder, only=["problems"], limit=2)
    assert_rows(latest_df, "msg_key", [("10",), ("100",)])


def test_logged_messages_are_forwarded_once_and_in_order(
    spark, folder, store, monkeypatch
):
    sent = []
    monkeypatch.setattr(
        kafka,
        "send",
        lambda batch, _: sent.extend(kafka.to_kafka_records(batch).collect()),
    )
    exports = [
        make_directory_entry("CN=pc", "computer", n, cn="pc", location=str(n))
        for n in (2, 1)
    ]
    write_feed(folder, feeds.DIRECTORY_ENTRIES, exports)
    publishing.publish_directory(spark, folder, store, only=["computers"])
    for _ in range(2):
        forward_to_kafka(store, "broker.example:9092")
    assert [(row.key, json.loads(row.value)["location"]) for row in sent] == [
        (b"pc", "1"),
        (b"pc", "2"),
    ]


def test_kafka_records_are_converted_to_the_feed_schema(spark):
    kafka_schema = (
        "key binary, value binary, topic string, partition int, offset bigint"
    )
    records = make_df(
        spark, f"{kafka_schema}, timestamp timestamp, timestampType int", []
    )
    assert (
        kafka.from_kafka_records(records).schema
        == make_df(spark, TOPIC_MESSAGES, []).schema
    )
