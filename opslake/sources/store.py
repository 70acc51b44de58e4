"""A directory of versioned Parquet tables that supports overwrite, append and upsert.

Spark cannot safely overwrite files that it is reading, so every write goes to a new versioned
directory and is committed once Spark has written its ``_SUCCESS`` marker::

    sdp_tickets/00000001-snapshot/          the full table
    sdp_tickets/00000002-delta/             only the rows changed by a later run
    sdp_tickets/00000034-delta-from2/       the deltas from version 2 onward, compacted into one
    sdp_tickets/00000036-promotion-from35/  no rows: promotes delta 35 to be the snapshot

Tables are merge-on-read: the latest snapshot is merged with all later deltas. Upserting a small
batch into a large table therefore writes little data, and an interrupted write leaves the table
unchanged. Small deltas are compacted together; the snapshot is rewritten only when they approach
its size. A delta that supersedes the entire table, such as a full reload of a landing zone that has
grown, is promoted to a snapshot without merging. Files are never deleted; see ``Store.superseded``.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from opslake.operators import merge
from opslake.session import new_scratch_path
from opslake.sources import files
from opslake.tables import Table

log = logging.getLogger(__name__)

_COMMIT_DIR_PATTERN = re.compile(
    r"(\d+)-(empty|snapshot|delta|promotion)(?:-batch(\d+))?(?:-from(\d+))?"
)


class MissingTable(LookupError):
    """Raised when a required table does not exist in the store."""


class _Commit(NamedTuple):
    number: int
    kind: str
    batch_id: int | None
    covers_from: int
    path: str

    @classmethod
    def named(cls, table_dir: str, name: str) -> _Commit | None:
        if not (match := _COMMIT_DIR_PATTERN.fullmatch(name)):
            return None
        batch_id = int(match[3]) if match[3] else None
        return cls(
            int(match[1]),
            match[2],
            batch_id,
            int(match[4] or match[1]),
            f"{table_dir}/{name}",
        )

    def as_snapshot(self) -> _Commit:
        return self._replace(kind="snapshot")


class Store:
    """Versioned Parquet tables under a single root directory.

    Args:
        spark: Session used for reads and writes.
        root: Directory accessible to all executors.
        max_deltas: Number of deltas at which a keyed table's smaller deltas are compacted.
        min_merge_bytes: Write a new snapshot when the total delta size exceeds both this value and
            half the size of the current snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        max_deltas: int = 32,
        min_merge_bytes: int = 2**30,
    ) -> None:
        if not root:
            raise ValueError("a store needs a root folder")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.max_deltas = max_deltas
        self.min_merge_bytes = min_merge_bytes
        self._listed: dict[str, list[_Commit]] = {}
        self._columns_at: dict[str, list[str]] = {}
        self._bytes_at: dict[str, int] = {}

    @classmethod
    def at(cls, spark: SparkSession, location: str | Store | None) -> Store:
        """Resolve a path or instance to a store. ``None`` creates one in the shared directory."""
        if isinstance(location, Store):
            return location
        if location is None:
            location = new_scratch_path(spark, "store")
            log.info("no store was named, so this run writes to %s", location)
        return cls(spark, location)

    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""
        return bool(self._live(table))

    def require(self, *tables: Table) -> None:
        """Raise ``MissingTable`` unless all the tables exist."""
        missing = [table.name for table in tables if not self.exists(table)]
        if missing:
            raise MissingTable(f"{self.root} has no table {', '.join(missing)}")

    def ensure(self, table: Table) -> None:
        """Create the table if it does not exist, or add any missing declared columns."""
        if not self._widened(table):
            self._write(table, self.spark.range(0), "empty")

    def read(self, table: Table, *, extras: bool = False) -> DataFrame:
        """Read the current table version. Later writes don't affect the returned DataFrame."""
        return self.read_with_history(table).select(
            *(table.types if extras else table.names)
        )

    def read_with_history(self, table: Table) -> DataFrame:
        """Read all stored columns. Upserting these rows with new values corrects them in place."""
        live_commits = self._live(table)
        if not live_commits:
            raise MissingTable(f"{self.root} has no table {table.name}")
        return _exclude_deleted(self._combine(table, live_commits), table)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table and return the number of rows written."""
        return self._write(table, df, "snapshot")

    def append(self, table: Table, df: DataFrame) -> int:
        """Append to a table without keys and return the number of rows written."""
        if table.keys:
            raise ValueError(f"{table.name} has keys and takes upserts only")
        return self._write(table, df, "delta" if self._widened(table) else "snapshot")

    def upsert(
        self, table: Table, changes: DataFrame, batch_id: int | None = None
    ) -> int:
        """Upsert the output of ``merge.collapse_changes`` and return the number of keys written.

        Upserts are idempotent unless the table has counters. A stream that writes to such a table
        passes its ``batch_id``, so that a replay of the last committed batch is skipped.
        """
        live_commits = self._widened(table)
        if (
            batch_id is not None
            and live_commits
            and live_commits[-1].batch_id == batch_id
        ):
            return 0
        if not live_commits or live_commits[-1].kind == "empty":
            return self._write(table, changes, "snapshot", batch_id)
        rows_written = self._write(table, changes, "delta", batch_id)
        if rows_written and self._is_restated(table):
            self._promote(table)
        else:
            self._tidy(table)
        return rows_written

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single snapshot with all declared columns."""
        self.require(table)
        live_commits = self._live(table)
        df = self._combine(table, live_commits, merge.upsert)
        if table.clustered_by:
            df = df.sortWithinPartitions(*table.clustered_by)
        self._write(table, df, "snapshot", live_commits[-1].batch_id)

    def superseded(self, table: Table) -> list[str]:
        """List the directories that the table no longer needs, for external retention cleanup."""
        live_commits = self._live(table)
        older_commits = (
            c
            for c in self._list(table)
            if live_commits and c.number < live_commits[-1].number
        )
        return [
            c.path
            for c in older_commits
            if c not in live_commits and c.covers_from != live_commits[0].number
        ]

    def expose(self, database: str, tables: Iterable[Table]) -> None:
        """Register the tables as views in a catalog database. Missing tables get empty views.

        Each later write from a session that uses this catalog refreshes its table's view.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {{folder}}",
            folder=f"{self.root}/_catalog",
        )
        files.touch(self.spark, f"{self.root}/_databases/{database}")
        for table in tables:
            self._point_view(database, table, self._widened(table))

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def _list(self, table: Table) -> list[_Commit]:
        """List all commits, complete or not, oldest first. Promoted deltas appear as snapshots."""
        table_dir = f"{self.root}/{table.name}"
        names = files.children(self.spark, table_dir)
        commits = sorted(
            filter(None, (_Commit.named(table_dir, name) for name in names))
        )
        promoted_versions = {
            commit.covers_from for commit in commits if commit.kind == "promotion"
        }
        return [
            commit.as_snapshot() if commit.number in promoted_versions else commit
            for commit in commits
        ]

    def _writes(self, table: Table) -> list[_Commit]:
        """Return the cached candidate commits, relisting only if another writer has started one."""
        commits = self._listed.get(table.name)
        if commits is None or files.exists(
            self.spark, self._start_mark(table, _next_version(commits))
        ):
            commits = self._listed[table.name] = self._list(table)
        return commits

    def _start_mark(self, table: Table, version: int) -> str:
        return f"{self.root}/_started/{table.name}/{version}"

    def _live(self, table: Table) -> list[_Commit]:
        """Return the latest committed snapshot, then the committed deltas not yet superseded."""
        live_commits: list[_Commit] = []
        for commit in reversed(self._writes(table)):
            if live_commits and commit.number >= live_commits[0].covers_from:
                continue
            if commit.path in self._columns_at or files.exists(
                self.spark, f"{commit.path}/_SUCCESS"
            ):
                live_commits.insert(0, commit)
                if commit.kind != "delta":
                    break
        return live_commits

    def _widened(self, table: Table) -> list[_Commit]:
        """Return the live commits, first evolving the schema if declared columns are missing."""
        live_commits = self._live(table)
        if live_commits and set(merge.stored_column_types(table)) - set(
            self._columns(live_commits[0])
        ):
            self.compact(table)
            return self._live(table)
        return live_commits

    def _columns(self, commit: _Commit) -> list[str]:
        if commit.path not in self._columns_at:
            self._columns_at[commit.path] = self.spark.read.parquet(commit.path).columns
        return self._columns_at[commit.path]

    def _bytes(self, commit: _Commit) -> int:
        if commit.path not in self._bytes_at:
            self._bytes_at[commit.path] = files.size_in_bytes(self.spark, commit.path)
        return self._bytes_at[commit.path]

    def _is_restated(self, table: Table) -> bool:
        """Return whether the latest delta supersedes all earlier rows.

        Small deltas return False without being compared, as the check is not worth its cost.
        """
        *earlier, latest = self._live(table)
        if 2 * self._bytes(latest) < sum(map(self._bytes, earlier)):
            return False
        scan = partial(self._scan, table, earlier[0])
        return merge.drop_superseded(scan(earlier), scan([latest]), table).isEmpty()

    def _promote(self, table: Table) -> None:
        """Promote the latest delta to a snapshot without rewriting its data."""
        version = _next_version(self._writes(table))
        latest = self._live(table)[-1]
        name = f"{version:08d}-promotion-from{latest.number}"
        promotion = _Commit.named(f"{self.root}/{table.name}", name)
        files.touch(self.spark, self._start_mark(table, version))
        files.touch(self.spark, f"{promotion.path}/_PROMOTED")
        self._listed[table.name] = [latest.as_snapshot(), promotion]
        self._point_views(table)

    def _tidy(self, table: Table) -> None:
        """Compact as needed to bound delta count and size while limiting write amplification."""
        live_commits = self._live(table)
        snapshot_size, *delta_sizes = map(self._bytes, live_commits)
        if sum(delta_sizes) > max(self.min_merge_bytes, snapshot_size / 2):
            self.compact(table)
        elif len(delta_sizes) >= max(self.max_deltas, 2):
            while len(delta_sizes) > 2 and delta_sizes[0] > sum(delta_sizes[1:]):
                delta_sizes.pop(0)
            small_deltas = live_commits[-len(delta_sizes) :]
            df = merge.compact_deltas(
                self._scan(table, live_commits[0], small_deltas), table
            )
            self._write(
                table,
                df,
                "delta",
                small_deltas[-1].batch_id,
                small_deltas[0].covers_from,
            )

    def _scan(
        self, table: Table, snapshot: _Commit, commits: list[_Commit]
    ) -> DataFrame:
        # The snapshot's schema is evolved before any delta is written, so deltas share its columns.
        snapshot_columns = self._columns(snapshot)
        types = merge.stored_column_types(table)
        schema = ", ".join(
            f"`{name}` {types[name]}" for name in types if name in snapshot_columns
        )
        paths = [commit.path for commit in commits]
        return merge.conform_to_schema(
            self.spark.read.schema(schema).parquet(*paths), table
        )

    def _combine(
        self, table: Table, live_commits: list[_Commit], merge_fn=merge.overlay
    ) -> DataFrame:
        scan = partial(self._scan, table, live_commits[0])
        if len(live_commits) == 1 or not table.keys:
            return scan(live_commits)
        return merge_fn(scan(live_commits[:1]), scan(live_commits[1:]), table)

    def _point_views(self, table: Table) -> None:
        for database in files.children(self.spark, f"{self.root}/_databases"):
            if self.spark.catalog.tableExists(f"`{database}`.`{table.name}`"):
                self._point_view(database, table, self._live(table))

    def _point_view(
        self, database: str, table: Table, live_commits: list[_Commit]
    ) -> None:
        table_dir = files.qualify_path(self.spark, f"{self.root}/{table.name}")
        columns = ", ".join(merge.stored_column_types(table))

        def build_scan_sql(commits: list[_Commit]) -> str:
            names = ",".join(commit.path.rpartition("/")[2] for commit in commits)
            return f"SELECT {columns} FROM parquet.`{table_dir}/{{{names}}}`"

        if not live_commits:
            null_columns = ", ".join(
                f"NULL::{dtype} AS {name}" for name, dtype in table.types.items()
            )
            query = f"SELECT {null_columns} WHERE false"
        elif len(live_commits) == 1 or not table.keys:
            query = build_scan_sql(live_commits)
        else:
            merge_sql = merge.overlay_sql(table, "snapshot", "deltas")
            query = f"WITH snapshot AS ({build_scan_sql(live_commits[:1])}), deltas AS ({build_scan_sql(live_commits[1:])}) {merge_sql}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.{table.name} AS SELECT {', '.join(table.names)} "
            f"FROM ({query}) WHERE NOT ({table.deleted_when or 'false'})"
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        kind: str,
        batch_id: int | None = None,
        covers_from: int | None = None,
    ) -> int:
        version = _next_version(self._writes(table))
        live_commits = self._live(table)
        suffix_parts = {"batch": batch_id, "from": covers_from}
        suffix = "".join(
            f"-{name}{value}"
            for name, value in suffix_parts.items()
            if value is not None
        )
        commit = _Commit.named(
            f"{self.root}/{table.name}", f"{version:08d}-{kind}{suffix}"
        )
        df = merge.with_write_metadata(df, table, version)
        observation = Observation()
        files.touch(self.spark, self._start_mark(table, version))
        (
            (df if kind == "delta" else _exclude_deleted(df, table))
            .observe(observation, F.count("*").alias("rows"))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(commit.path, compression="zstd")
        )
        self._columns_at[commit.path] = list(merge.stored_column_types(table))
        self._listed[table.name] = [*live_commits, commit]
        self._point_views(table)
        return observation.get["rows"]


def _next_version(commits: list[_Commit]) -> int:
    return commits[-1].number + 1 if commits else 1


def _exclude_deleted(df: DataFrame, table: Table) -> DataFrame:
    return df.filter(f"NOT ({table.deleted_when})") if table.deleted_when else df
