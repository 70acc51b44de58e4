"""Jobs that orchestrate multiple loads, verify the results and export them downstream."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake import tables
from opslake.operators.frames import create_literal_df, row_counts
from opslake.options import DEFAULT_AS_OF
from opslake.plans import api_loads, changes, file_loads
from opslake.plans.estate import TABLES, Estate, Source
from opslake.plans.loading import LandingLike, StoreLike, load, resolve_locations
from opslake.plans.views import register_views
from opslake.session import reliable_checkpoint, run_concurrently
from opslake.sources import files
from opslake.sources.landing import ENDPOINT_DEVICES, THREAT_REPORTS, Landing
from opslake.sources.sql_store import SqlStore, key_cuts
from opslake.sources.store import Store

log = logging.getLogger(__name__)

_VERIFIED_VIEW_LOADS = (
    api_loads.sync_problems,
    api_loads.sync_directory_users,
    api_loads.sync_user_licenses,
    api_loads.sync_crm_roles,
    api_loads.sync_role_assignments,
    api_loads.sync_hosts,
    file_loads.load_asset_register,
)
_FULL_REFRESH_LOADS = (
    api_loads.sync_tickets,
    *_VERIFIED_VIEW_LOADS,
    api_loads.sync_user_profiles,
    api_loads.sync_directory_computers,
    api_loads.sync_directory_groups,
    api_loads.sync_directory_ous,
    api_loads.sync_license_skus,
    file_loads.load_other_assets,
)
# These feeds are optional. If a site lacks them, their tables are not created, because empty
# tables would wrongly imply that there are no unprotected devices and no threats.
_SECURITY_LOADS = {
    tables.DEVICES: (ENDPOINT_DEVICES, file_loads.load_endpoint_devices),
    tables.THREAT_SUMMARY: (THREAT_REPORTS, file_loads.load_threat_summary),
    tables.THREAT_EVENTS: (THREAT_REPORTS, file_loads.load_threat_events),
}

_EXPORTED_TICKET_COLUMNS = """
    ticket_id subject status priority category support_group technician requester_email
    created_time resolved_time is_overdue sla_violated
""".split()


class RefreshFailed(RuntimeError):
    """Raised when any load in a refresh fails. Successful loads and the run log are still saved."""


def setup_reporting_views(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Prepare a store for SQL users and return row counts for seven views as a smoke test.

    Loads the feeds behind these views and any available security feeds, creates the remaining
    tables or adds their missing columns, and registers every view.
    """
    landing, store = resolve_locations(spark, landing, store)
    loaders = [*_VERIFIED_VIEW_LOADS, *_get_security_loaders(landing)]
    run_concurrently(
        spark, [partial(loader, spark, landing, store) for loader in loaders]
    )
    create_tables(store)
    register_views(spark, store, as_of=as_of)
    views_to_verify = (
        "vw_employee_master",
        "vw_zabbix_active_problems",
        "vw_users_no_laptop",
        "vw_ad_entra_gap",
        "vw_service_accounts",
        "vw_role_user_counts",
        "vw_orphan_roles",
    )
    return row_counts(
        {name: spark.table(name) for name in views_to_verify}, "view_name"
    )


def create_tables(store: Store) -> None:
    """Add missing columns to existing tables and create any missing non-security tables."""
    target_tables = [
        table for table in TABLES if table not in _SECURITY_LOADS or store.exists(table)
    ]
    run_concurrently(
        store.spark, [partial(store.ensure, table) for table in target_tables]
    )


def _get_security_loaders(landing: Landing) -> list[Callable[..., DataFrame]]:
    loaders = []
    for feed, loader in _SECURITY_LOADS.values():
        if files.exists(landing.spark, landing.path(feed)):
            loaders.append(loader)
        else:
            log.warning(
                "%s is skipped: there is no feed %s", loader.__name__, feed.name
            )
    return loaders


def full_refresh(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Load all feeds concurrently and return row counts for the main tables and views.

    Security feeds are skipped if absent. Any other missing feed or failed load is logged and
    recorded in the run log without stopping the remaining loads. With ``raise_on_failure``, the
    run then raises ``RefreshFailed`` so that a scheduler can detect the failure.
    """
    landing, store = resolve_locations(spark, landing, store)
    run = _RefreshRun("full-refresh", store, raise_on_failure)
    loaders = [*_FULL_REFRESH_LOADS, *_get_security_loaders(landing)]
    run.attempt(
        {loader.__name__: partial(loader, spark, landing, store) for loader in loaders}
    )
    run_concurrently(spark, [run.record, partial(create_tables, store)])

    views = ("vw_employee_master", "vw_ad_entra_gap", "vw_orphan_roles")
    register_views(spark, store, only=views)
    main_tables = (
        tables.USERS,
        tables.LAPTOPS,
        tables.TICKETS,
        tables.ROLES,
        tables.HOSTS,
    )
    names_to_verify = [*(table.name for table in main_tables), *views]
    return row_counts(
        {name: spark.table(name) for name in names_to_verify}, "table_name"
    )


def weekly_refresh(
    spark: SparkSession,
    landing: LandingLike,
    store: StoreLike = None,
    *,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Load tickets and licences, and return this run's record from the run log.

    If one load fails, the other still runs and the failure is recorded. See ``full_refresh``.
    """
    landing, store = resolve_locations(spark, landing, store)
    run = _RefreshRun("weekly-full", store, raise_on_failure)
    write_counts = run.attempt(
        {
            "tickets": lambda: load(store, changes.tickets(landing, keep_raw=True)),
            "licenses": lambda: api_loads.upsert_skus_and_licenses(landing, store),
        }
    )
    ticket_count, (sku_count, license_count) = write_counts.get(
        "tickets", 0
    ), write_counts.get("licenses", (0, 0))
    return run.record(
        tickets_written=ticket_count,
        skus_written=sku_count,
        licenses_written=license_count,
        records_written=ticket_count + sku_count + license_count,
    )


def table_row_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count of each of the sixteen tables."""
    provider = Estate(spark, source)
    return row_counts(
        {table.name: provider.unenriched(table) for table in TABLES}, "table_name"
    )


def export_to_sql_store(
    spark: SparkSession,
    source: Source,
    *,
    url: str | None = None,
    properties: Mapping[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Upsert the tickets into the SQL database that dashboards query, and read them back.

    Only new or changed tickets are written, using at most ``connections`` concurrent connections.
    Without a JDBC ``url``, this uses an in-memory database local to the current process.
    """
    database = SqlStore(spark, url, properties, connections)
    # Materialise at full cluster parallelism first, as only a few tasks may access the database.
    tickets = reliable_checkpoint(
        Estate(spark, source)[tables.TICKETS].select(*_EXPORTED_TICKET_COLUMNS)
    )
    database.upsert(tables.TICKETS.name, tickets, "ticket_id")
    partition_bounds = key_cuts(tickets, "ticket_id", connections)
    return database.read(tables.TICKETS.name, "ticket_id", partition_bounds)


class _RefreshRun:
    """Runs a set of independent loads and records the outcome in the run log."""

    def __init__(self, name: str, store: Store, raise_on_failure: bool) -> None:
        self._store = store
        self._raise_on_failure = raise_on_failure
        self._fields = {
            "run_name": name,
            "run_id": uuid.uuid4().hex,
            "started_at": _utc_now(),
        }
        self._errors: dict[str, str] = {}

    def attempt(self, loaders: Mapping[str, Callable[[], object]]) -> dict:
        """Run the loaders concurrently and return the results of those that succeeded."""
        results = {}

        def run_loader(name: str) -> None:
            try:
                results[name] = loaders[name]()
            except Exception as error:
                log.exception("%s failed", name)
                self._errors[name] = str(error).partition("\n")[0]

        run_concurrently(
            self._store.spark, [partial(run_loader, name) for name in loaders]
        )
        return results

    def record(self, **counts: int) -> DataFrame:
        """Append the outcome to the run log and return the stored record."""
        errors = [
            f"{name} failed: {message}"
            for name, message in sorted(self._errors.items())
        ]
        outcome = {
            "status": "failed" if errors else "success",
            "error_message": "; ".join(errors) or None,
            "finished_at": _utc_now(),
        }
        table, store = tables.RUN_LOG, self._store
        row = {**self._fields, **outcome, **counts}
        store.append(
            table,
            create_literal_df(store.spark, f"{table.columns}, {table.extras}", [row]),
        )
        if errors and self._raise_on_failure:
            raise RefreshFailed(outcome["error_message"])
        run_log = store.read(table, extras=True)
        return run_log.filter(F.col("run_id") == row["run_id"]).select(*table.names)


def _utc_now() -> datetime:
    return datetime.now(timezone.utc)
