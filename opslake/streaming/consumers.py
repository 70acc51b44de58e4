"""Consumers that apply topic messages to the stored tables.

``messages`` is a landing folder containing the ``topic_messages`` feed, a streaming DataFrame with
that schema, or a function that subscribes to the given topics, such as ``kafka.read_stream``.
Messages are applied in offset order, so results are unaffected by out-of-order arrival, duplicate
delivery or restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import tables, topics
from opslake.operators import licenses, merge
from opslake.operators.frames import union_all
from opslake.operators.messages import (
    MESSAGE_ORDER,
    decode,
    count_messages_by_topic,
    filter_by_topics,
    validate_messages,
)
from opslake.operators.rejects import filter_valid, filter_rejected
from opslake.options import select_entries
from opslake.plans import changes
from opslake.plans.loading import LandingLike, StoreLike, load
from opslake.session import cached, run_concurrently
from opslake.sources import files
from opslake.sources.figures import record_metrics
from opslake.sources.landing import TICKET_PAGES, TOPIC_MESSAGES, Landing
from opslake.sources.store import Store
from opslake.streaming.runner import MessageSource, read_message_stream, run_stream
from opslake.tables import Table
from opslake.topics import Topic

_DIRECTORY_STATE = Table(
    "directory_state",
    """topic string, entity_key string, distinguished_name string, description string, ou string,
    department string, title string, os string, group_type string, member_count int,
    enabled boolean, last_logon timestamp""",
)
_CRM_STATE = Table(
    "crm_state",
    """topic string, role_id string, user_id string, role_name string, business_unit string,
    ingested_at timestamp""",
)
_MONITORING_STATE = Table(
    "monitoring_state",
    """topic string, entity_id string, host_name string, host_group string, status string,
    trigger_id string, severity_level int, clock timestamp, acknowledged boolean,
    recovered_at timestamp, duration_seconds bigint, available string, last_seen_at timestamp""",
)
_LICENSE_STATE = Table(
    "license_state",
    """topic string, sku_id string, user_id string, friendly_name string, consumed_units int,
    enabled_units int, available_units int, utilization_pct decimal(12,2),
    service_plans array<string>, email string, display_name string, department string,
    job_title string, account_enabled boolean, created_datetime timestamp""",
)
_TICKET_STATE = """
    ticket_id subject status priority category support_group technician requester_email
    created_time resolved_time closed_time is_overdue sla_violated
""".split()


def consume(
    messages: MessageSource,
    store: Store,
    selected_topics: Sequence[Topic],
    follow: bool = False,
) -> dict[str, int]:
    """Upsert each topic into its table and write rejected messages to a dead-letter table.

    Each topic has its own checkpoint and dead-letter table, regardless of which topics are consumed
    together. Returns the number of messages applied per topic in this run.
    """
    tasks = [
        partial(_consume_topic, messages, store, topic, follow)
        for topic in selected_topics
    ]
    return {
        topic.name: count
        for topic, count in zip(selected_topics, run_concurrently(store.spark, tasks))
    }


def consume_directory_topics(
    spark: SparkSession,
    messages: MessageSource,
    store: StoreLike = None,
    *,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Consume the users, groups, ous and computers topics, or those in ``only``, into their tables."""
    store = Store.at(spark, store)
    selected_topics = list(select_entries(topics.DIRECTORY_TOPICS, only).values())
    consume(messages, store, selected_topics)
    return _union_topic_tables(
        store, selected_topics, _DIRECTORY_STATE, key_as="entity_key"
    )


def consume_crm_topics(
    spark: SparkSession,
    messages: MessageSource,
    store: StoreLike = None,
    *,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Consume the roles and userroles topics, or those in ``only``, into their tables.

    If ``store`` is given, it must already contain the tables, so that a mistyped path fails fast.
    """
    selected_topics = list(select_entries(topics.CRM_TOPICS, only).values())
    if store is None:
        store = Store.at(spark, None)
        run_concurrently(
            spark, [partial(store.ensure, topic.table) for topic in selected_topics]
        )
    store = Store.at(spark, store)
    store.require(*(topic.table for topic in selected_topics))
    consume(messages, store, selected_topics)
    return _union_topic_tables(store, selected_topics, _CRM_STATE)


def consume_monitoring_topics(
    spark: SparkSession, messages: MessageSource, store: StoreLike = None
) -> DataFrame:
    """Consume the problem and host topics. Existing rows have only their state columns updated."""
    store = Store.at(spark, store)
    selected_topics = list(topics.MONITORING_TOPICS.values())
    consume(messages, store, selected_topics)
    return _union_topic_tables(
        store, selected_topics, _MONITORING_STATE, key_as="entity_id"
    )


def consume_license_topics(
    spark: SparkSession,
    messages: MessageSource,
    store: StoreLike = None,
    *,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Consume the skus and users topics, or those in ``only``, into the SKU and license tables.

    These messages carry each record's position in its source feed, so the tables match the result
    of a direct load even if an older delivery is published after a newer one.
    """
    store = Store.at(spark, store)
    selected_topics = list(select_entries(topics.LICENSE_TOPICS, only).values())
    consume(messages, store, selected_topics)
    return _union_topic_tables(store, selected_topics, _LICENSE_STATE)


def consume_ticket_topic(
    spark: SparkSession,
    messages: MessageSource,
    store: StoreLike = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Upsert the ticket topic into the tickets table. With ``follow``, run until stopped.

    If the table does not exist yet, it is first backfilled from any pages in the landing zone.
    """
    store = Store.at(spark, store)
    if not store.exists(tables.TICKETS) and not isinstance(
        messages, (DataFrame, Callable)
    ):
        landing = Landing.at(spark, messages)
        if files.exists(spark, landing.path(TICKET_PAGES)):
            load(store, changes.tickets(landing, keep_raw=True))
    store.ensure(tables.TICKETS)
    consume(messages, store, [topics.TICKETS], follow)
    return store.read(tables.TICKETS).select(*_TICKET_STATE)


def message_rejects(
    spark: SparkSession,
    messages: MessageSource,
    store: StoreLike = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Split messages from all consumed topics into accepted and rejected, and return the rejects."""
    store = Store.at(spark, store)
    dlq_table = tables.dead_letter_table("all_topics")

    def apply_batch(validated_df: DataFrame) -> None:
        outputs = {
            tables.ACCEPTED_MESSAGES: filter_valid(validated_df),
            dlq_table: filter_rejected(validated_df),
        }
        counts = run_concurrently(
            spark,
            [
                partial(_deduplicate_and_upsert, store, *output)
                for output in outputs.items()
            ],
        )
        record_metrics(store, "messages", dict(zip(("accepted", "refused"), counts)))

    _run_validated_stream(
        messages, store, "message_rejects", topics.CONSUMED_TOPICS, apply_batch, follow
    )
    store.ensure(dlq_table)
    return store.read(dlq_table)


def topic_load_audit(spark: SparkSession, landing: LandingLike) -> DataFrame:
    """Count the distinct accepted and rejected messages per topic."""
    raw_df = Landing.at(spark, landing).read(TOPIC_MESSAGES)
    return count_messages_by_topic(validate_messages(raw_df, topics.CONSUMED_TOPICS))


def _consume_topic(
    messages: MessageSource, store: Store, topic: Topic, follow: bool
) -> int:
    dlq_table = tables.dead_letter_table(topic.name)
    applied_count = 0

    def apply_batch(validated_df: DataFrame) -> None:
        nonlocal applied_count
        if (counts := count_messages_by_topic(validated_df).first()) is None:
            return
        writers = {
            "accepted": lambda: store.upsert(
                topic.table, _build_topic_changes(validated_df, topic)
            ),
            "refused": lambda: _deduplicate_and_upsert(
                store, dlq_table, filter_rejected(validated_df)
            ),
        }
        run_concurrently(
            store.spark,
            [writer for status, writer in writers.items() if counts[status]],
        )
        applied_count += counts["accepted"]
        record_metrics(store, "applied", {topic.name: counts["accepted"]})

    _run_validated_stream(messages, store, topic.name, [topic], apply_batch, follow)
    return applied_count


def _build_topic_changes(validated_df: DataFrame, topic: Topic) -> DataFrame:
    records = decode(validated_df, topic)
    if topic is topics.USER_LICENSES:
        records = licenses.with_placeholders(records)
    if not topic.source_order:
        return merge.collapse_changes(
            records, topic.table, MESSAGE_ORDER, merge.ChangeSource.STREAMED
        )
    records = records.withColumn(
        "delivery", F.format_string("%019d %010d", *MESSAGE_ORDER)
    )
    return merge.collapse_changes(
        records, topic.table, [*topic.source_order, "delivery"]
    )


def _run_validated_stream(
    messages: MessageSource,
    store: Store,
    name: str,
    selected_topics: Sequence[Topic],
    apply_batch: Callable[[DataFrame], None],
    follow: bool,
) -> None:
    """Stream the selected topics, caching each validated micro-batch so it is parsed only once."""

    def validate_and_apply(batch: DataFrame, _batch_id: int) -> None:
        with cached(validate_messages(batch, selected_topics)) as validated_df:
            apply_batch(validated_df)

    stream_df = filter_by_topics(
        read_message_stream(store.spark, messages, selected_topics), selected_topics
    )
    run_stream(stream_df, store, name, validate_and_apply, follow)


def _deduplicate_and_upsert(store: Store, table: Table, messages: DataFrame) -> int:
    return store.upsert(table, merge.collapse_changes(messages, table))


def _union_topic_tables(
    store: Store,
    selected_topics: Sequence[Topic],
    output_schema: Table,
    key_as: str | None = None,
) -> DataFrame:
    """Union the topics' tables using ``output_schema``, filling missing columns with nulls."""

    def read_topic_table(topic: Topic) -> DataFrame:
        store.ensure(topic.table)
        df = store.read(topic.table, extras=True).withColumn("topic", F.lit(topic.name))
        if key_as:
            df = df.withColumn(key_as, F.col(topic.table.keys[0]))
        return merge.conform_to_schema(
            df.withColumnRenamed("hostname", "host_name"), output_schema
        )

    return union_all(map(read_topic_table, selected_topics))
