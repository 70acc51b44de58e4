"""Load the directory, CRM, licence, helpdesk and monitoring feeds into their target tables.

Each load takes a landing folder and a store, and returns the updated table. Loads are incremental
and idempotent: rerunning after an interruption neither loses nor duplicates rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import tables
from opslake.operators import hierarchy, licenses, merge, monitoring
from opslake.operators.directory import BASE_DN, EXPORT_ORDER_COLUMNS
from opslake.operators.pages import PAGE_ORDER
from opslake.operators.rejects import filter_valid
from opslake.plans import changes
from opslake.plans.loading import (
    LandingLike,
    StoreLike,
    load,
    load_and_read,
    backfill_lookup_columns,
    resolve_locations,
    quarantine,
    upsert,
)
from opslake.session import cached, run_concurrently
from opslake.sources.figures import record_metrics
from opslake.sources.landing import CLOUD_USERS, MONITOR_PROBLEMS, SKU_NAMES, Landing
from opslake.sources.store import Store


def directory_user_records(
    spark: SparkSession, landing: LandingLike, *, base_dn: str = BASE_DN
) -> DataFrame:
    """Return one typed record per user export, before merging or filtering out invalid rows."""
    records = changes.users(Landing.at(spark, landing), base_dn).records
    user_columns = [
        name for name in tables.USERS.names if name not in EXPORT_ORDER_COLUMNS
    ]
    exports = records.select("distinguished_name", "exported_at", *user_columns)
    return exports.dropDuplicates(list(EXPORT_ORDER_COLUMNS))


def sync_directory_users(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    base_dn: str = BASE_DN,
) -> DataFrame:
    """Upsert user exports. Existing accounts keep their location; contact and flags are updated."""
    landing, store = resolve_locations(spark, landing, store)
    return load_and_read(store, changes.users(landing, base_dn))


def sync_user_profiles(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    base_dn: str = BASE_DN,
) -> DataFrame:
    """Upsert each account's latest export in full, to serve profile lookups from the store."""
    landing, store = resolve_locations(spark, landing, store)
    return load_and_read(store, changes.user_profiles(landing, base_dn))


def sync_directory_computers(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    base_dn: str = BASE_DN,
) -> DataFrame:
    """Upsert computer exports, updating the OS, enabled flag and last logon of existing rows."""
    landing, store = resolve_locations(spark, landing, store)
    return load_and_read(store, changes.computers(landing, base_dn))


def sync_directory_groups(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    base_dn: str = BASE_DN,
) -> DataFrame:
    """Upsert group exports, updating the type and members of existing groups.

    Each group's latest export is also stored keyed by DN, for membership queries.
    """
    landing, store = resolve_locations(spark, landing, store)
    return load_and_read(
        store, changes.groups(landing, base_dn), changes.group_entries(landing, base_dn)
    )


def sync_directory_ous(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    base_dn: str = BASE_DN,
) -> DataFrame:
    """Upsert organisational unit exports and rebuild the OU hierarchy, flattened by depth."""
    landing, store = resolve_locations(spark, landing, store)
    ous = load_and_read(store, changes.ous(landing, base_dn))
    store.replace(tables.OU_TREE, hierarchy.ou_tree(ous))
    return ous


def sync_crm_roles(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert CRM security roles, keeping the latest raw record for each role."""
    landing, store = resolve_locations(spark, landing, store)
    return load_and_read(store, changes.roles(landing, keep_raw=True))


def sync_role_assignments(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert CRM role assignments, including those that reference an unknown role."""
    landing, store = resolve_locations(spark, landing, store)
    return load_and_read(store, changes.role_assignments(landing))


def sync_license_skus(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert subscribed cloud SKUs with their names, available units and utilisation."""
    landing, store = resolve_locations(spark, landing, store)
    _load_with_sku_names(landing, store, changes.skus(landing))
    return store.read(tables.SKUS)


def sync_user_licenses(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert cloud account licences. Accounts that were never licensed keep a placeholder row."""
    landing, store = resolve_locations(spark, landing, store)
    _load_licenses(landing, store, direct=False)
    return store.read(tables.USER_LICENSES)


def _load_with_sku_names(
    landing: Landing, store: Store, named: changes.ChangeSet
) -> int:
    """Load a change set enriched with SKU names, and backfill new names onto existing rows."""
    table_existed = store.exists(named.table)
    written_count = load(store, named)
    if table_existed:
        backfill_lookup_columns(
            store, named.table, "sku_id", landing.read(SKU_NAMES), named.look_up
        )
    return written_count


def _load_licenses(landing: Landing, store: Store, direct: bool) -> int:
    load_tasks = [
        partial(
            _load_with_sku_names, landing, store, changes.user_licenses(landing, direct)
        ),
        partial(load, store, changes.account_pulls(landing)),
    ]
    return run_concurrently(store.spark, load_tasks)[0]


def upsert_skus_and_licenses(landing: Landing, store: Store) -> tuple[int, int]:
    """Upsert SKUs, then licensed accounts, and return the number of keys written to each table."""
    sku_count = _load_with_sku_names(landing, store, changes.skus(landing))
    unlicensed = landing.read(CLOUD_USERS).filter(
        F.size(licenses.assigned_sku_ids()) == 0
    )
    unlicensed = unlicensed.select("user_id", "fetched_at").distinct()
    load_licensed = partial(_load_licenses, landing, store, direct=True)
    license_count, skipped_count = run_concurrently(
        store.spark, [load_licensed, unlicensed.count]
    )
    record_metrics(
        store, tables.USER_LICENSES.name, {"skipped as unlicensed": skipped_count}
    )
    return sku_count, license_count


def load_licenses_direct(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Load SKUs and licences in a single run, skipping and counting unlicensed accounts."""
    landing, store = resolve_locations(spark, landing, store)
    upsert_skus_and_licenses(landing, store)
    assigned_licenses = store.read(tables.USER_LICENSES).filter(
        F.col("sku_id").isNotNull()
    )
    return assigned_licenses.drop("upn", "created_datetime")


def sync_tickets(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert helpdesk tickets, keeping each ticket's original creation time and latest state."""
    landing, store = resolve_locations(spark, landing, store)
    return load_and_read(store, changes.tickets(landing, keep_raw=True))


def sync_problems(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert polled problems with their trigger's host. Later polls update only their state.

    Triggers are persisted too, so a problem and its trigger can arrive in different batches.
    """
    landing, store = resolve_locations(spark, landing, store)
    polls = changes.problems(landing)
    updates = merge.collapse_changes(polls.records, polls.table, polls.order)
    return _upsert_triggers_and_problems(
        landing, store, updates, merge.ChangeSource.LANDED
    )


def load_problems_direct(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert polled problems, overwriting all of a problem's columns with its latest poll."""
    landing, store = resolve_locations(spark, landing, store)
    polls = monitoring.parse_direct_problem_polls(landing.read(MONITOR_PROBLEMS))
    latest = merge.collapse_changes(
        polls, tables.PROBLEMS, monitoring.POLL_ORDER, overwrite=True
    )
    return _upsert_triggers_and_problems(
        landing, store, latest, merge.ChangeSource.OVERWRITING
    ).select(
        "problem_id",
        "host_name",
        "problem_name",
        "severity",
        "severity_level",
        "status",
        F.coalesce("clock", F.timestamp_seconds(F.lit(0))).alias("started_at"),
        "acknowledged",
    )


def _upsert_triggers_and_problems(
    landing: Landing, store: Store, updates: DataFrame, route: merge.ChangeSource
) -> DataFrame:
    """Upsert the incoming triggers, then upsert the problems enriched from all stored triggers."""
    is_direct = route is merge.ChangeSource.OVERWRITING
    build_lookup = (
        monitoring.last_host_lookup if is_direct else monitoring.trigger_lookup
    )
    table_existed = store.exists(tables.PROBLEMS)
    triggers = changes.triggers(landing)
    with cached(triggers.records) as incoming_triggers:
        load(store, triggers)
        enrich = partial(
            monitoring.with_trigger, triggers=build_lookup(store.read(tables.TRIGGERS))
        )
        upsert(store, tables.PROBLEMS, enrich(updates))
        if table_existed:
            backfill_lookup_columns(
                store, tables.PROBLEMS, "trigger_id", incoming_triggers, enrich, route
            )
    return store.read(tables.PROBLEMS)


def sync_hosts(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Upsert hosts, updating the status, availability and last-seen time of existing rows."""
    landing, store = resolve_locations(spark, landing, store)
    return load_and_read(store, changes.hosts(landing))


def load_hosts_direct(
    spark: SparkSession, landing: LandingLike, store: StoreLike = None
) -> DataFrame:
    """Insert hosts that are not yet in the store, with all their groups and templates."""
    landing, store = resolve_locations(spark, landing, store)
    records = monitoring.with_direct_status(changes.hosts(landing).records)
    existing = store.read(tables.HOSTS) if store.exists(tables.HOSTS) else None
    inserts = merge.select_inserts(
        filter_valid(records), existing, tables.HOSTS, PAGE_ORDER
    )
    run_concurrently(
        spark,
        [
            lambda: upsert(store, tables.HOSTS, inserts),
            lambda: quarantine(store, tables.HOSTS.name, records, PAGE_ORDER),
        ],
    )
    output_columns = [
        "host_id",
        "hostname",
        "display_name",
        "status",
        "available",
        "ip_address",
    ]
    return store.read(tables.HOSTS, extras=True).select(
        *output_columns, "host_groups", "templates"
    )
