"""Jobs that publish landing zone feeds as keyed JSON messages.

Each job appends to a store's topic log and returns the published messages, read back from the log.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import tables, topics
from opslake.functions.json_fields import extract_field
from opslake.functions.text import null_if_empty, coalesce_empty
from opslake.functions.times import days_before
from opslake.operators import access, directory, helpdesk, licenses, merge, monitoring
from opslake.operators.directory import BASE_DN, EXPORT_ORDER_COLUMNS
from opslake.operators.frames import named, union_all
from opslake.operators.messages import encode
from opslake.operators.pages import (
    PAGE_ORDER,
    extract_helpdesk_records,
    extract_odata_records,
)
from opslake.operators.rejects import filter_valid
from opslake.options import DEFAULT_AS_OF, select_entries
from opslake.plans import changes
from opslake.plans.loading import LandingLike, StoreLike, resolve_locations, quarantine
from opslake.session import run_concurrently
from opslake.sources import landing as feeds
from opslake.sources import topic_log
from opslake.sources.figures import record_metrics
from opslake.sources.store import Store
from opslake.topics import Topic

log = logging.getLogger(__name__)

_DIRECTORY_RECORDS = {
    topics.USERS: ("user", directory.user_records),
    topics.GROUPS: ("group", directory.group_records),
    topics.OUS: ("organizationalUnit", directory.ou_records),
    topics.COMPUTERS: ("computer", directory.computer_records),
}


def publish_directory(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    only: Iterable[str] | None = None,
    dry_run: bool = False,
    base_dn: str = BASE_DN,
) -> DataFrame:
    """Publish all exports of users, groups, ous and computers, or the subset named in ``only``.

    A dry run returns the same messages and logs their metrics, but writes nothing.
    """
    landing, store = resolve_locations(spark, landing, store)
    selected_topics = list(select_entries(topics.DIRECTORY_TOPICS, only).values())

    def build_messages(topic: Topic) -> DataFrame:
        object_class, flatten = _DIRECTORY_RECORDS[topic]
        entries = landing.read(feeds.DIRECTORY_ENTRIES)
        entries = entries.filter(F.array_contains("object_class", object_class))
        records = flatten(_deduplicate_and_sort(entries, "exported_at", "dn"), base_dn)
        flag_columns = [
            name if name in records.columns else F.lit(None).cast("boolean").alias(name)
            for name in ("enabled", "is_service_account")
        ]
        return encode(
            records,
            topic,
            coalesce_empty(topic.table.keys[0]),
            *EXPORT_ORDER_COLUMNS,
            *flag_columns,
        )

    metric_exprs = {
        **_topic_count_exprs(selected_topics),
        "service accounts": F.count_if("is_service_account"),
        "disabled users": F.count_if(_matches_topic(topics.USERS) & ~F.col("enabled")),
        "enabled computers": F.count_if(
            _matches_topic(topics.COMPUTERS) & F.col("enabled")
        ),
    }
    messages = union_all(map(build_messages, selected_topics))
    if dry_run:
        log.info("would publish: %s", _compute_metrics(messages, metric_exprs))
    else:
        messages = _publish(store, messages, metric_exprs)
    return _cast_messages_to_string(messages).select(
        "topic",
        F.col("distinguished_name").alias("dn"),
        "exported_at",
        "msg_key",
        "msg_value",
    )


def publish_tickets(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    days: int | None = 7,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish records of tickets created in the last ``days`` days, or all if 0 or ``None``."""
    landing, store = resolve_locations(spark, landing, store)
    pages = landing.read(feeds.TICKET_PAGES)
    tickets = filter_valid(
        extract_helpdesk_records(_deduplicate_and_sort(pages, "page_id"), keep_raw=True)
    )
    tickets = tickets.withColumns(helpdesk.ticket_fields())
    if days:
        tickets = tickets.filter(F.col("created_time") > days_before(as_of, days))
    # Serialise IDs as strings: consumers that parse numbers as doubles would lose precision.
    tickets = tickets.withColumn("ticket_id", extract_field(F.col("record"), "id"))
    passthrough_columns = [*PAGE_ORDER, "status", "created_time"]
    published = _publish(
        store,
        encode(tickets, topics.TICKETS, F.col("ticket_id"), *passthrough_columns),
        _topic_count_exprs([topics.TICKETS]),
        pages={tables.TICKETS.name: extract_helpdesk_records(pages)},
    )
    return _cast_messages_to_string(published).select(
        *PAGE_ORDER, "topic", "msg_key", "status", "created_time", "msg_value"
    )


def publish_crm_roles(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Publish all CRM roles and userroles records, or the subset named in ``only``."""
    landing, store = resolve_locations(spark, landing, store)
    selected_topics = list(select_entries(topics.CRM_TOPICS, only).values())
    assignment_key = F.concat("user_id", F.lit(":"), "role_id")
    topic_specs = {
        topics.ROLES: ("roles", access.role_fields(), F.col("role_id")),
        topics.ROLE_ASSIGNMENTS: (
            "systemuserroles",
            access.assignment_fields(),
            assignment_key,
        ),
    }
    pages, messages = {}, []
    for topic in selected_topics:
        entity, fields, key = topic_specs[topic]
        entity_pages = landing.read(feeds.ODATA_PAGES).filter(F.col("entity") == entity)
        pages[topic.table.name] = extract_odata_records(entity_pages, entity)
        records = extract_odata_records(
            _deduplicate_and_sort(entity_pages, "page_id"), entity
        )
        messages.append(
            encode(filter_valid(records).withColumns(fields), topic, key, *PAGE_ORDER)
        )
    published = _publish(
        store, union_all(messages), _topic_count_exprs(selected_topics), pages
    )
    return _cast_messages_to_string(published).select(
        *PAGE_ORDER, "topic", "msg_key", "msg_value"
    )


def publish_licenses(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Publish all subscribed SKU and user licence records, including unlicensed accounts."""
    landing, store = resolve_locations(spark, landing, store)
    sku_names = landing.read(feeds.SKU_NAMES)
    records = extract_odata_records(landing.read(feeds.ODATA_PAGES), "subscribedSkus")
    skus = licenses.with_sku_names(
        filter_valid(records).withColumns(licenses.sku_fields()), sku_names
    )
    skus = _deduplicate_and_sort(skus.drop("record"), *PAGE_ORDER)
    snapshot_keys = ["fetched_at", "user_id"]
    accounts = landing.read(feeds.CLOUD_USERS).dropDuplicates(snapshot_keys)
    user_licenses = topic_log.range_partition_and_sort(
        licenses.explode_licenses(accounts, sku_names), *snapshot_keys, "record_no"
    )
    user_license_key = F.concat_ws(
        "_", "user_id", F.coalesce(null_if_empty(F.col("sku_id")), F.lit("none"))
    )
    passthrough_columns = ["fetched_at", "friendly_name"]
    messages = [
        encode(skus, topics.SKUS, coalesce_empty("sku_id"), *passthrough_columns),
        encode(
            user_licenses, topics.USER_LICENSES, user_license_key, *passthrough_columns
        ),
    ]
    published = _publish(
        store,
        union_all(messages),
        _topic_count_exprs([topics.SKUS, topics.USER_LICENSES]),
        pages={tables.SKUS.name: records},
    )
    output_columns = ["topic", "msg_key", "fetched_at", "friendly_name", "msg_value"]
    return _cast_messages_to_string(published).select(*output_columns)


def publish_monitoring(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    only: Iterable[str] | None = None,
    days: int = 7,
    limit: int | None = 5000,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the latest state of all hosts and of the ``limit`` most recent problems.

    Problems are restricted to the last ``days`` days; a limit of 0 or ``None`` publishes all of
    them. ``only`` selects problems or hosts.
    """
    landing, store = resolve_locations(spark, landing, store)
    selected_topics = list(select_entries(topics.MONITORING_TOPICS, only).values())
    pages, messages = {}, []
    if topics.PROBLEMS in selected_topics:
        problem_changes = changes.problems(landing)
        recent_problems = problem_changes.look_up(
            monitoring.get_recent_problems(problem_changes.records, as_of, days, limit)
        )
        pages["triggers"] = changes.triggers(landing).records
        messages.append(
            encode(
                recent_problems,
                topics.PROBLEMS,
                F.col("problem_id"),
                "host_name",
                "status",
            )
        )
    if topics.HOSTS in selected_topics:
        records = pages[tables.HOSTS.name] = changes.hosts(landing).records
        hosts = merge.get_latest_records(filter_valid(records), ["host_id"], PAGE_ORDER)
        host_name = F.col("display_name").alias("host_name")
        messages.append(
            encode(hosts, topics.HOSTS, F.col("host_id"), host_name, "status")
        )
    published = _publish(
        store, union_all(messages), _topic_count_exprs(selected_topics), pages
    )
    return _cast_messages_to_string(published).select(
        "topic", "msg_key", "host_name", "status", "msg_value"
    )


def _deduplicate_and_sort(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Deduplicate rows on the key columns, then range-partition and sort by those columns."""
    return topic_log.range_partition_and_sort(
        rows.dropDuplicates(list(key_columns)), *key_columns
    )


def _publish(
    store: Store,
    messages: DataFrame,
    metric_exprs: Mapping[str, Column],
    pages: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Append messages to the topic log, quarantine rejects from ``pages``, and record metrics."""
    quarantine_tasks = [
        partial(quarantine, store, f"publish_{name}", records, PAGE_ORDER)
        for name, records in (pages or {}).items()
    ]
    append_task = partial(topic_log.append_messages, store, messages)
    published, *_ = run_concurrently(store.spark, [append_task, *quarantine_tasks])
    record_metrics(store, "published", _compute_metrics(published, metric_exprs))
    return published


def _compute_metrics(
    messages: DataFrame, metric_exprs: Mapping[str, Column]
) -> dict[str, int]:
    return messages.agg(*named(metric_exprs)).first().asDict()


def _matches_topic(topic: Topic) -> Column:
    return F.col("topic") == topic.name


def _topic_count_exprs(selected_topics: Sequence[Topic]) -> dict[str, Column]:
    return {topic.name: F.count_if(_matches_topic(topic)) for topic in selected_topics}


def _cast_messages_to_string(messages: DataFrame) -> DataFrame:
    return messages.withColumns(
        {c: F.col(c).cast("string") for c in ("msg_key", "msg_value")}
    )
