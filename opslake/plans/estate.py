"""Source-independent access to the current state of each table, for use by reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from functools import cached_property
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from opslake import tables
from opslake.operators import asset_sheets, identity, merge, threats
from opslake.operators.rejects import filter_valid
from opslake.plans import changes
from opslake.session import reliable_checkpoint
from opslake.sources.landing import ASSET_SHEET_ROWS, ENDPOINT_DEVICES, Landing
from opslake.sources.store import Store
from opslake.tables import Table

_UPSERT_TABLES: dict[Table, Callable[[Landing], changes.ChangeSet]] = {
    tables.USERS: changes.users,
    tables.COMPUTERS: changes.computers,
    tables.GROUPS: changes.groups,
    tables.OUS: changes.ous,
    tables.ROLES: changes.roles,
    tables.ROLE_ASSIGNMENTS: changes.role_assignments,
    tables.SKUS: changes.skus,
    tables.USER_LICENSES: changes.user_licenses,
    tables.TICKETS: changes.tickets,
    tables.PROBLEMS: changes.problems,
    tables.HOSTS: changes.hosts,
    tables.THREAT_SUMMARY: changes.threat_summary,
}
_FULL_REFRESH_TABLES: dict[Table, Callable[[Landing], DataFrame]] = {
    tables.LAPTOPS: lambda landing: asset_sheets.build_laptop_register(
        landing.read(ASSET_SHEET_ROWS)
    ),
    tables.OTHER_ASSETS: lambda landing: asset_sheets.parse_other_assets(
        landing.read(ASSET_SHEET_ROWS)
    ),
    tables.DEVICES: lambda landing: landing.read(ENDPOINT_DEVICES),
    tables.THREAT_EVENTS: lambda landing: filter_valid(
        threats.extract_detection_records(changes.read_threat_reports(landing))
    ),
}

TABLES = (*_UPSERT_TABLES, *_FULL_REFRESH_TABLES)

# These tables back individual reports and are not exposed to SQL users.
_UPSERT_TABLES |= {
    tables.USER_PROFILES: changes.user_profiles,
    tables.GROUP_ENTRIES: changes.group_entries,
    tables.ACCOUNT_PULLS: changes.account_pulls,
}

# Key for ``Estate.employees`` in a ``ColumnsByTable`` mapping.
EMPLOYEES = "employees"

ColumnsByTable = Mapping[Table | str, Sequence[str]]


class _CachedProjection:
    """A thread-safe projection of a table, checkpointed once on first use."""

    def __init__(self, columns: Sequence[str]) -> None:
        self._columns = columns
        self._lock = RLock()
        self._kept: DataFrame | None = None

    def of(self, df: DataFrame) -> DataFrame:
        with self._lock:
            if self._kept is None:
                self._kept = reliable_checkpoint(df.select(*self._columns))
        return self._kept


class Estate:
    """Provides tables to reports from one of three source types.

    * A ``Store``: the tables persisted by the loads. This is what production uses.
    * A landing folder or its path: the same rows, merged on read from the raw feeds.
    * A mapping from tables to DataFrames.

    A provider opens each table once, so reports that use the same provider as their source see a
    consistent snapshot even if loads run in between.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self._frames: dict[tuple[Table, bool], DataFrame] = {}
        self._shared: dict[Table, RLock] = {}
        self._excerpts: dict[Table | str, _CachedProjection] = {}
        self._is_borrowed = isinstance(source, Estate)
        if isinstance(source, Estate):
            self._source = source._source
            self._frames = source._frames
            self._shared = source._shared
            self._excerpts = source._excerpts
        elif isinstance(source, (Store, Mapping)):
            self._source = source
        else:
            self._source = Landing.at(spark, source)

    def sharing(
        self, *shared_tables: Table, columns: ColumnsByTable | None = None
    ) -> Estate:
        """Mark tables to be merged from raw feeds and checkpointed once, for repeated reads.

        Spark cannot prune columns across a checkpoint, so a job may list the ``columns`` it needs
        and will receive only those. Listing columns for ``EMPLOYEES`` checkpoints that DataFrame
        too; the user and licence columns they derive from must also be listed. A provider that
        wraps another ignores ``columns``, since other reports read the same tables.
        """
        if columns and isinstance(self._source, Landing) and not self._is_borrowed:
            self._excerpts = {
                table: _CachedProjection(names) for table, names in columns.items()
            }
        for table in set(shared_tables) - set(self._excerpts):
            self._shared.setdefault(table, RLock())
        return self

    def replacing(
        self, spark: SparkSession, overrides: Mapping[Table, DataFrame]
    ) -> Estate:
        """Return a new provider with the given tables overridden and all others unchanged."""
        provider = Estate(spark, self._source)
        provider._frames = dict(self._frames)
        for table, df in overrides.items():
            provider._frames[table, False] = provider._frames[table, True] = df
        return provider

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the table, including its lookup columns."""
        return self._frame(table, lookups=True)

    def unenriched(self, table: Table) -> DataFrame:
        """Return the table without its ``looked_up`` columns, so the lookup feed is not needed."""
        return self._frame(table, lookups=False).drop(*table.looked_up)

    @property
    def licenses(self) -> DataFrame:
        """The licences of each cloud user, without SKU names."""
        return self.unenriched(tables.USER_LICENSES)

    @cached_property
    def employees(self) -> DataFrame:
        """Each employee's directory account joined with their cloud identity."""
        users = self[tables.USERS]
        licenses = self.licenses
        if EMPLOYEES not in self._excerpts:
            return identity.employees(users, licenses)
        # Fill the pruned columns with nulls to match the schemas; the projection drops them again.
        conformed = merge.conform_to_schema(
            users, tables.USERS
        ), merge.conform_to_schema(licenses, tables.USER_LICENSES)
        return self._excerpts[EMPLOYEES].of(identity.employees(*conformed))

    @cached_property
    def employee_master(self) -> DataFrame:
        """Employees joined with their laptops."""
        return identity.employee_master(
            self[tables.USERS],
            self.licenses,
            self[tables.LAPTOPS],
            staff=self.employees,
        )

    def _frame(self, table: Table, lookups: bool) -> DataFrame:
        with self._shared.get(table, nullcontext()):
            if (table, lookups) not in self._frames:
                self._frames[table, lookups] = self._read(table, lookups)
        df = self._frames[table, lookups]
        return self._excerpts[table].of(df) if table in self._excerpts else df

    def _read(self, table: Table, lookups: bool) -> DataFrame:
        source = self._source
        if isinstance(source, Store):
            return source.read(table)
        if isinstance(source, Mapping):
            return source[table]
        if table in _UPSERT_TABLES:
            df = _UPSERT_TABLES[table](source).state(lookups)
        else:
            df = _FULL_REFRESH_TABLES[table](source)
        df = merge.conform_to_schema(df, table, table.names)
        return reliable_checkpoint(df) if table in self._shared else df


Source = str | Landing | Store | Mapping[Table, DataFrame] | Estate
