"""Shared load steps: upserting changes and quarantining rejected records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators import joins, merge
from opslake.operators.rejects import build_quarantine_records
from opslake.plans.changes import ChangeSet
from opslake.session import reliable_checkpoint, run_concurrently
from opslake.sources.figures import record_metrics
from opslake.sources.landing import Landing
from opslake.sources.store import Store
from opslake.tables import Table, quarantine_table

LandingLike = str | Landing
StoreLike = str | Store | None


def resolve_locations(
    spark: SparkSession, landing: LandingLike, store: StoreLike
) -> tuple[Landing, Store]:
    """Resolve a job's landing zone and store, defaulting to a new store in the shared folder."""
    return Landing.at(spark, landing), Store.at(spark, store)


def quarantine(
    store: Store, job: str, records: DataFrame, origin: Sequence[str]
) -> int:
    """Upsert deduplicated rejected records into the job's quarantine table and return the count."""
    if "reason" not in records.columns:
        return 0
    table = quarantine_table(job)
    quarantined_count = store.upsert(
        table, merge.collapse_changes(build_quarantine_records(records, origin), table)
    )
    record_metrics(store, job, {"quarantined": quarantined_count})
    return quarantined_count


def upsert(store: Store, table: Table, collapsed_changes: DataFrame) -> int:
    """Merge collapsed changes into the table, then record and return the number of keys written."""
    keys_written = store.upsert(table, collapsed_changes)
    record_metrics(store, table.name, {"keys written": keys_written})
    return keys_written


def load(store: Store, changes: ChangeSet) -> int:
    """Upsert valid changes, quarantine rejected ones, and return the number of keys written."""
    table = changes.table
    keys_written, _ = run_concurrently(
        store.spark,
        [
            lambda: upsert(store, table, changes.reduced()),
            lambda: quarantine(store, table.name, changes.records, changes.order),
        ],
    )
    return keys_written


def load_and_read(
    store: Store, changes: ChangeSet, *other_changes: ChangeSet
) -> DataFrame:
    """Load all change sets concurrently and return the updated table for ``changes``."""
    run_concurrently(
        store.spark,
        [partial(load, store, change_set) for change_set in (changes, *other_changes)],
    )
    return store.read(changes.table)


def backfill_lookup_columns(
    store: Store,
    table: Table,
    key: str,
    incoming_keys: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    change_source: merge.ChangeSource = merge.ChangeSource.LANDED,
) -> None:
    """Recompute lookup columns for rows from ``change_source`` whose ``key`` a lookup feed just sent.

    Only rows whose lookup values change are written. Stale keys are first identified from the
    distinct lookup values, so full rows are shuffled only for those keys.
    """
    lookup_values = F.struct(*table.looked_up)

    def get_changed_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        affected_rows = joins.semi_join(df, key, keys_df, key).withColumn(
            "_before", lookup_values
        )
        return enrich(affected_rows).filter(lookup_values != F.col("_before"))

    stored_rows = store.read_with_history(table).filter(
        F.col(merge.FIRST)["route"] == change_source.value
    )
    distinct_lookups = stored_rows.select(
        key, *table.fallbacks, *table.looked_up
    ).distinct()
    stale_keys = reliable_checkpoint(
        get_changed_rows(distinct_lookups, incoming_keys).select(key)
    )
    updated_count = (
        0
        if stale_keys.isEmpty()
        else store.upsert(table, get_changed_rows(stored_rows, stale_keys))
    )
    record_metrics(store, table.name, {"lookups corrected": updated_count})
