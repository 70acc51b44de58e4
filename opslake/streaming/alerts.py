"""Streaming monitoring jobs: disaster notifications and active alert counts per host."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import topics
from opslake.operators import joins, merge, monitoring
from opslake.operators.frames import union_all
from opslake.operators.messages import MESSAGE_ORDER, decode, validate_messages
from opslake.plans import changes
from opslake.plans.loading import LandingLike, StoreLike, resolve_locations
from opslake.session import cached, reliable_checkpoint
from opslake.sources.landing import MONITOR_PROBLEMS
from opslake.sources.store import Store
from opslake.streaming.runner import MessageSource, read_message_stream, run_stream
from opslake.tables import (
    ACTIVE_ALERT_COUNTS,
    ACTIVE_ALERTS,
    DISASTER_OUTBOX,
    PROBLEMS,
    Table,
)


def stream_disaster_alerts(
    spark: SparkSession,
    messages: MessageSource,
    store: StoreLike = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Write one outbox notification for each problem that is ever active at disaster severity.

    Notifications are not sent. The outbox is keyed by problem, so redeliveries and restarts create
    no duplicates, and a late-arriving earlier message only corrects the existing record.
    """
    store = Store.at(spark, store)
    validated_df = validate_messages(
        read_message_stream(spark, messages, [topics.PROBLEMS]), [topics.PROBLEMS]
    )
    problems = decode(validated_df, topics.PROBLEMS).withColumnRenamed(
        "clock", "started_at"
    )
    is_disaster = monitoring.is_active() & (
        F.col("severity_level") == monitoring.DISASTER
    )
    disasters = problems.filter(is_disaster).select(
        *DISASTER_OUTBOX.names, *MESSAGE_ORDER
    )

    def upsert_outbox(batch: DataFrame, _batch_id: int) -> None:
        store.upsert(
            DISASTER_OUTBOX,
            merge.collapse_changes(batch, DISASTER_OUTBOX, MESSAGE_ORDER),
        )

    run_stream(disasters, store, DISASTER_OUTBOX.name, upsert_outbox, follow)
    store.ensure(DISASTER_OUTBOX)
    return store.read(DISASTER_OUTBOX)


def stream_active_alerts(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    follow: bool = False,
) -> DataFrame:
    """Incrementally maintain the active alert count per host as polls arrive.

    Spark's state store holds a few values for every problem, including resolved ones, with no
    watermark, so late polls are never dropped and cannot reopen a problem. The aggregation emits
    only the problems updated in each micro-batch. Of those, only currently or previously active
    problems are written, and counts are recomputed only for their hosts.
    """
    landing, store = resolve_locations(spark, landing, store)
    triggers = reliable_checkpoint(
        monitoring.trigger_lookup(changes.triggers(landing).state(), ["host_technical"])
    )
    polls = monitoring.parse_problem_polls(landing.stream(MONITOR_PROBLEMS))
    state_columns = [
        "problem_id",
        "trigger_id",
        "severity_level",
        "clock",
        "status",
        "acknowledged",
    ]
    state_df = merge.current_state(polls, PROBLEMS, monitoring.POLL_ORDER).select(
        *state_columns
    )
    # Wrap the row in a struct to hide the partitioning column. If a batch exposes it, only the first
    # reference in a plan hits the cache, and every other one recomputes the stateful aggregation.
    state_df = state_df.select(F.struct("*").alias("problem"))
    store.ensure(ACTIVE_ALERTS)
    run_stream(
        state_df,
        store,
        ACTIVE_ALERTS.name,
        partial(_update_alert_counts, store, triggers),
        follow,
    )
    store.ensure(ACTIVE_ALERT_COUNTS)
    return store.read(ACTIVE_ALERT_COUNTS)


def _update_alert_counts(
    store: Store, triggers: DataFrame, batch: DataFrame, batch_id: int
) -> None:
    def upsert_rows(table: Table, df: DataFrame) -> None:
        versioned_df = df.withColumn("batch_id", F.lit(batch_id))
        store.upsert(table, merge.collapse_changes(versioned_df, table, ["batch_id"]))

    stored_alerts = store.read(ACTIVE_ALERTS, extras=True)
    with cached(batch.select("problem.*")) as problems:
        # Materialize the cache so Spark knows the batch size and won't broadcast a large batch.
        problems.count()
        with cached(
            _build_alert_changes(stored_alerts, problems, triggers)
        ) as changed_alerts:
            affected_hosts = stored_alerts.join(
                changed_alerts, "problem_id", "left_semi"
            ).union(changed_alerts)
            affected_hosts = affected_hosts.select("host_technical").distinct()
            host_alerts = joins.semi_join(
                stored_alerts, "host_technical", affected_hosts, "host_technical"
            )
            unchanged_alerts = host_alerts.join(
                changed_alerts, "problem_id", "left_anti"
            )
            active_df = union_all(
                [
                    unchanged_alerts,
                    changed_alerts.filter("NOT resolved"),
                    affected_hosts,
                ]
            )
            # Write counts first, so a retried batch can still find each problem's previous host.
            upsert_rows(ACTIVE_ALERT_COUNTS, monitoring.count_alerts_by_host(active_df))
            upsert_rows(ACTIVE_ALERTS, changed_alerts)


def _build_alert_changes(
    stored_alerts: DataFrame, problems: DataFrame, triggers: DataFrame
) -> DataFrame:
    """Return active problems with their hosts, plus stored alerts that are now ``resolved``.

    Resolved problems matter only if they are already stored, so they need no host lookup.
    """
    resolved_ids = problems.filter(~monitoring.is_active()).selectExpr(
        "problem_id AS resolved_id"
    )
    resolved_df = stored_alerts.join(resolved_ids, F.expr("problem_id <=> resolved_id"))
    active_df = monitoring.with_trigger(
        problems.filter(monitoring.is_active()), triggers
    )
    # Keep the stored alerts on the left: a plan runs in its left DataFrame's session, and the
    # micro-batch's session has adaptive query execution disabled.
    return union_all(
        [
            resolved_df.withColumn("resolved", F.lit(True)),
            active_df.withColumn("resolved", F.lit(False)),
        ]
    ).select(*stored_alerts.columns)
