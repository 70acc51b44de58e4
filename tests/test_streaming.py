"""Streaming tests covering multiple micro-batches, restarts, failures and malformed messages."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from opslake import tables, topics
from opslake.sources import landing as feeds
from opslake.sources.landing import TOPIC_MESSAGES, Landing
from opslake.sources.store import MissingTable, Store
from opslake.streaming import alerts, consumers, detections
from tests.helpers import (
    assert_rows,
    assert_same_rows,
    at,
    run_duckdb_query,
    day,
    write_feed,
    make_message,
    make_page,
    read_feed,
    settings,
)

TICKETS_TOPIC = topics.TICKETS.name


class SimulatedCrash(Exception):
    pass


class CrashingStore(Store):
    """Store that raises after each write, before the stream can commit the batch to its checkpoint."""

    def _write(self, *args):
        super()._write(*args)
        raise SimulatedCrash("stopped after a write")


@pytest.mark.parametrize(
    ("job", "feed", "fixed_feed"),
    [
        (consumers.consume_monitoring_topics, TOPIC_MESSAGES, None),
        (consumers.consume_ticket_topic, TOPIC_MESSAGES, feeds.TICKET_PAGES),
        (consumers.message_rejects, TOPIC_MESSAGES, None),
        (alerts.stream_disaster_alerts, TOPIC_MESSAGES, None),
        (alerts.stream_active_alerts, feeds.MONITOR_PROBLEMS, feeds.RPC_PAGES),
        (detections.stream_threat_detections, feeds.THREAT_REPORTS, None),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_out_of_order_input_and_crash_do_not_change_result(
    spark, small_feeds, folder, store, job, feed, fixed_feed
):
    if fixed_feed:
        write_feed(folder, fixed_feed, read_feed(small_feeds, fixed_feed))
    rows = read_feed(small_feeds, feed)
    shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
    first_batch, second_batch, third_batch = (
        rows.take(shuffled_indices[i::3]) for i in range(3)
    )

    write_feed(folder, feed, first_batch)
    job(spark, folder, store)
    write_feed(folder, feed, second_batch)
    with pytest.raises(Exception, match="stopped after a write"):
        job(spark, folder, CrashingStore(spark, store.root))
    write_feed(folder, feed, third_batch)
    assert_same_rows(
        job(spark, folder, store.root), run_duckdb_query(small_feeds, job.__name__)
    )


def test_validation_accepts_message_or_rejects_with_first_failure_reason(
    spark, folder, store
):
    # Synthetic messages, deliberately corrupted for this test.
    unparsable = [
        None,
        b"",
        b'{"ticket_id": "1"',
        b'[{"ticket_id": 1}]',
        b'{"ticket_id": 1} x',
    ]
    unparsable.append(b'{"ticket_id": 1, "subject": "\xff"}')
    unparsable += [b'{"ticket_id":1},"complete":true} junk', b'{"ticket_id":1},{}']
    cases = [
        *((value, "unparsable") for value in unparsable),
        *(
            (value, "missing_field")
            for value in ({}, {"ticket_id": ""}, {"TICKET_ID": 1})
        ),
        *(({"ticket_id": bad_id}, "bad_id") for bad_id in ("x", 1.5, 2**63, True)),
        (b' {"ticket_id": -7, "extra": {}}\n', None),
    ]
    messages = [
        make_message(TICKETS_TOPIC, offset, value)
        for offset, (value, _) in enumerate(cases, start=1)
    ]
    messages += [
        make_message("nobody.reads", 1, None),
        make_message(topics.ROLES.name, 20, {"role_id": "r"}),
    ]
    for _ in range(2):
        write_feed(folder, TOPIC_MESSAGES, messages)

    rejected_df = consumers.message_rejects(
        spark, Landing(spark, folder, batch_bytes=1), store
    )
    expected = [
        (offset, reason) for offset, (_, reason) in enumerate(cases, start=1) if reason
    ]
    assert_rows(rejected_df, "msg_offset reason", [*expected, (20, "missing_field")])
    assert_rows(store.read(tables.ACCEPTED_MESSAGES), "msg_offset", [(len(cases),)])


def test_ticket_messages_apply_after_pages_in_offset_order(spark, folder):
    write_feed(
        folder,
        feeds.TICKET_PAGES,
        [make_page(9, {"requests": [{"id": 1, "status": "Paged"}]})],
    )
    created_at_noon = {"created_time": "2024-02-01 14:00:00+02:00"}
    messages = [
        make_message(
            TICKETS_TOPIC,
            2,
            {"ticket_id": "1", "status": "Last", "is_overdue": None, **created_at_noon},
            0,
        ),
        make_message(TICKETS_TOPIC, 1, {"ticket_id": 1, "status": "First"}, 5),
        make_message(
            TICKETS_TOPIC, 3, {"ticket_id": "02", "status": "New", **created_at_noon}, 0
        ),
        make_message(TICKETS_TOPIC, 3, {"ticket_id": 2}, 1),
    ]
    write_feed(folder, TOPIC_MESSAGES, messages)
    assert_rows(
        consumers.consume_ticket_topic(spark, folder),
        "ticket_id status created_time is_overdue",
        [(1, "Last", None, None), (2, None, at("2024-02-01 12:00"), False)],
    )


def test_consume_returns_counts_per_topic_and_resumes_from_checkpoint(
    spark, folder, store
):
    crm_topics = list(topics.CRM_TOPICS.values())
    topic_name = topics.ROLE_ASSIGNMENTS.name
    first_message = make_message(
        topic_name, 1, {"user_id": "U", "role_id": "R", "role_name": "Old"}
    )
    write_feed(
        folder,
        TOPIC_MESSAGES,
        [first_message, first_message, make_message(topic_name, 2, None)],
    )
    assert consumers.consume(folder, store, [topics.ROLE_ASSIGNMENTS]) == {
        topic_name: 1
    }
    assert consumers.consume(folder, store, crm_topics) == {
        topics.ROLES.name: 0,
        topic_name: 0,
    }

    write_feed(
        folder,
        TOPIC_MESSAGES,
        [make_message(topic_name, 3, {"user_id": "u", "role_id": "r"})],
    )
    assert consumers.consume(folder, store, crm_topics)[topic_name] == 1
    assert_rows(store.read(tables.ROLE_ASSIGNMENTS), "user_id role_name", [("u", None)])


def test_poll_rewrites_only_affected_problem_and_host(spark, folder, store):
    def make_poll(problem_id, fetched_day=1, **columns):
        return {
            "eventid": problem_id,
            "objectid": str(problem_id),
            "fetched_at": day(fetched_day),
            **columns,
        }

    triggers = [{"triggerid": str(n), "hosts": [{"host": f"h{n}"}]} for n in range(3)]
    write_feed(
        folder,
        feeds.RPC_PAGES,
        [make_page(1, {"result": triggers}, rpc_method="trigger.get")],
    )
    for polls in ([make_poll(n) for n in range(3)], [make_poll(0, 2, r_eventid="7")]):
        write_feed(folder, feeds.MONITOR_PROBLEMS, polls)
        counts_df = alerts.stream_active_alerts(spark, folder, store)
    assert_rows(counts_df, "host_technical active_alerts", [("h1", 1), ("h2", 1)])
    for table in (tables.ACTIVE_ALERTS, tables.ACTIVE_ALERT_COUNTS):
        last_write_df = spark.read.parquet(
            str(max(Path(store.root, table.name).iterdir()))
        )
        assert_rows(last_write_df, "host_technical", [("h0",)])


def _make_poll(problem_id, trigger_id, fetched_day=1, **columns):
    return {
        "eventid": problem_id,
        "objectid": trigger_id,
        "fetched_at": day(fetched_day),
        **columns,
    }


def _write_trigger_feed(folder, page_id, **host_by_trigger):
    triggers = [
        {"triggerid": trigger_id, "hosts": [{"host": host}]}
        for trigger_id, host in host_by_trigger.items()
    ]
    write_feed(
        folder,
        feeds.RPC_PAGES,
        [make_page(page_id, {"result": triggers}, rpc_method="trigger.get")],
    )


def test_problems_that_were_never_active_are_not_written(spark, folder, store):
    _write_trigger_feed(folder, 1, a="web", b="mail")
    for polls in (
        [_make_poll(1, "a")],
        [_make_poll(2, "a", r_eventid="7"), _make_poll(3, "b")],
    ):
        write_feed(folder, feeds.MONITOR_PROBLEMS, polls)
        counts_df = alerts.stream_active_alerts(spark, folder, store)
    assert_rows(counts_df, "host_technical active_alerts", [("web", 1), ("mail", 1)])
    for table in (tables.ACTIVE_ALERTS, tables.ACTIVE_ALERT_COUNTS):
        last_write_df = spark.read.parquet(
            str(max(Path(store.root, table.name).iterdir()))
        )
        assert_rows(last_write_df, "host_technical", [("mail",)])


def test_micro_batch_updates_state_once_per_problem(spark, folder, store, monkeypatch):
    progress, original_stop = [], StreamingQuery.stop

    def stop_spy(query):
        progress.extend(query.recentProgress)
        original_stop(query)

    monkeypatch.setattr(StreamingQuery, "stop", stop_spy)
    _write_trigger_feed(folder, 1, a="web")
    write_feed(
        folder,
        feeds.MONITOR_PROBLEMS,
        [_make_poll(problem_id, "a") for problem_id in range(5)],
    )
    alerts.stream_active_alerts(spark, folder, store)
    assert sum(batch.stateOperators[0].numRowsUpdated for batch in progress) == 5


def test_alert_counts_handle_unmatched_late_and_duplicate_polls(spark, folder, store):
    def process_polls(*polls):
        write_feed(folder, feeds.MONITOR_PROBLEMS, [*polls, *polls])
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            return alerts.stream_active_alerts(spark, folder, store)

    _write_trigger_feed(folder, 1, a="web", b="mail", hostless=None)
    unmatched_polls = [
        _make_poll(3, None),
        _make_poll(4, "hostless"),
        _make_poll(5, "unlisted"),
        _make_poll(None, None),
    ]
    counts_df = process_polls(
        _make_poll(1, "a"),
        _make_poll(2, "b"),
        *unmatched_polls,
        _make_poll(6, "a", 3, r_eventid="9"),
    )
    assert_rows(
        counts_df, "host_technical active_alerts", [("web", 1), ("mail", 1), ("", 3)]
    )

    _write_trigger_feed(folder, 2, a="proxy", b="relay")
    resolved_polls = [
        _make_poll(problem_id, None, 2, r_eventid="9") for problem_id in (2, 3, None)
    ]
    counts_df = process_polls(
        _make_poll(1, "a", 2), *resolved_polls, _make_poll(6, "a", 2)
    )
    assert_rows(counts_df, "host_technical active_alerts", [("proxy", 1), ("", 2)])
    assert_rows(store.read(tables.ACTIVE_ALERTS), "problem_id", [(1,), (4,), (5,)])


def test_crm_consumer_fails_fast_on_missing_tables(spark, small_feeds, store):
    store.ensure(tables.ROLES)
    with pytest.raises(MissingTable, match="dynamics_user_roles"):
        consumers.consume_crm_topics(spark, small_feeds, store)
    roles_df = consumers.consume_crm_topics(spark, small_feeds, store, only=["roles"])
    assert_rows(roles_df.select("topic").distinct(), "topic", [(topics.ROLES.name,)])


def test_consumer_in_follow_mode_processes_new_messages_until_stopped(
    spark, folder, store
):
    def wait_for_tickets(expected_count):
        deadline = time.monotonic() + 120
        while not (
            store.exists(tables.TICKETS)
            and store.read(tables.TICKETS).count() == expected_count
        ):
            assert time.monotonic() < deadline and not consumer_future.done()
            time.sleep(0.5)

    write_feed(
        folder, TOPIC_MESSAGES, [make_message(TICKETS_TOPIC, 1, {"ticket_id": 1})]
    )
    with ThreadPoolExecutor(1) as pool:
        consumer_future = pool.submit(
            consumers.consume_ticket_topic, spark, folder, store, follow=True
        )
        try:
            wait_for_tickets(1)
            write_feed(
                folder,
                TOPIC_MESSAGES,
                [make_message(TICKETS_TOPIC, 2, {"ticket_id": 2})],
            )
            wait_for_tickets(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        assert consumer_future.result().count() == 2
