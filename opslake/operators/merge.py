"""Upserts implemented as aggregations.

A table's merge policy defines which columns take a key's last change (updated columns) and which
keep its first (preserved columns). Every merged row stores the feed positions of both changes, so
merging reduces to ``min_by`` and ``max_by``. Late, duplicate or differently batched changes give
the same result, and Spark partially aggregates hot keys before the shuffle.

Positions in a landed feed and in a topic are not comparable. The source that most recently
advanced a key supplies its updated columns, so a newly landed page corrects a missed message while
replaying either source is a no-op. Preserved columns prefer the landed feed. Ties on position go to
the most recently written row, since it has the latest lookup values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from enum import IntEnum
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.operators.frames import named
from opslake.tables import Table

FIRST, LAST = "_first_change", "_last_change"
# Sequence numbers of the write that stored a row and of the first write containing its last change.
WRITE, SINCE = "_write", "_since"
# The key's high-water mark in the source that did not supply its last change.
OUTRANKED = "_outranked"

_POSITION = "struct<route:int,major:bigint,minor:bigint,tie:string>"
_HISTORY = {
    FIRST: _POSITION,
    LAST: _POSITION,
    WRITE: "bigint",
    SINCE: "bigint",
    OUTRANKED: _POSITION,
}


class ChangeSource(IntEnum):
    """The source of a change. For preserved columns, the lowest value takes precedence."""

    OVERWRITING = -1
    SEEDED = 0
    LANDED = 1
    STREAMED = 2


def stored_column_types(table: Table) -> dict[str, str]:
    """Return the table's column types, followed by the merge metadata columns if it has keys."""
    return table.types | (_HISTORY if table.keys else {})


def with_write_metadata(rows: DataFrame, table: Table, write_number: int) -> DataFrame:
    """Conform rows to the stored schema, adding the write number if the table has keys."""
    if table.keys:
        since = (
            F.coalesce(SINCE, F.lit(write_number))
            if SINCE in rows.columns
            else F.lit(write_number)
        )
        rows = rows.withColumns({WRITE: F.lit(write_number), SINCE: since})
    return conform_to_schema(rows, table)


def conform_to_schema(
    rows: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Select the table's stored columns, or only ``columns``, cast to their declared types.

    Missing columns get their defaults. Rows without positions count as older than every change.
    """
    return rows.select(
        *_conformed_columns(tuple(rows.dtypes), table, tuple(columns or ()))
    )


@cache
def _conformed_columns(
    dtypes: tuple[tuple[str, str], ...], table: Table, columns: tuple[str, ...]
) -> list[Column]:
    input_types = dict(dtypes)
    stored_types = stored_column_types(table)

    def conform_column(name: str) -> Column:
        if input_types.get(name) == stored_types[name]:
            return F.col(name)
        if name in input_types:
            value = F.col(name)
        elif name in (FIRST, LAST):
            value = _build_position_struct(ChangeSource.SEEDED, {})
        else:
            value = F.lit(table.defaults.get(name))
        return value.cast(stored_types[name]).alias(name)

    return [conform_column(name) for name in columns or stored_types]


def current_state(changes: DataFrame, table: Table, order: Sequence[str]) -> DataFrame:
    """Return the result of applying the changes to an empty table, without persisting it."""
    # Aggregate each column separately so that Spark can prune the unused ones.
    preserved, updated = _split_preserved_and_updated_columns(changes.columns, table)
    aggregates = [_ordered_agg_expr("min_by", name, *order) for name in preserved]
    aggregates += [_ordered_agg_expr("max_by", name, *order) for name in updated]
    return _aggregate_by_key(changes, table, aggregates)


def collapse_changes(
    changes: DataFrame,
    table: Table,
    order: Sequence[str] = (),
    route: ChangeSource = ChangeSource.LANDED,
    overwrite: bool = False,
) -> DataFrame:
    """Reduce changes to one row per key, ready for ``Store.upsert``.

    Args:
        changes: Rows with the table's keys and any of its other columns.
        table: The target table, which defines the merge policy.
        order: Columns that order the changes: up to two integers or timestamps, followed by
            at most one string. Changes that tie for the same key must be exact duplicates.
        route: The change source that the order refers to, either a landed feed or a topic.
        overwrite: Whether the last change also overwrites the preserved columns.
    """
    types = dict(changes.dtypes)
    first_pos = last_pos = _order_to_position_fields(
        {name: types[name] for name in order}
    )
    if overwrite:
        # Preserved columns take the minimum position, so invert it to make the latest change win.
        first_pos = last_pos | {
            field: F.bitwise_not(last_pos[field])
            for field in last_pos
            if field != "_tie"
        }
    # Pack all columns and only the varying position fields into two aggregates to cut shuffle size.
    preserved, updated = _split_preserved_and_updated_columns(changes.columns, table)
    aggregates = [
        F.min_by(
            F.struct(*named(first_pos), *preserved), F.struct(*named(first_pos))
        ).alias("_kept"),
        F.max_by(
            F.struct(*named(last_pos), *updated), F.struct(*named(last_pos))
        ).alias("_updated"),
    ]

    def unpack(
        struct: str, alias: str, source: ChangeSource, names: Sequence[str]
    ) -> list[Column]:
        fields = {field: F.col(f"{struct}.{field}") for field in last_pos}
        return [
            _build_position_struct(source, fields).alias(alias),
            *(F.col(f"{struct}.{name}") for name in names),
        ]

    return _aggregate_by_key(changes, table, aggregates).select(
        *table.keys,
        *unpack(
            "_kept", FIRST, ChangeSource.OVERWRITING if overwrite else route, preserved
        ),
        *unpack("_updated", LAST, route, updated),
        *table.summed,
    )


def select_inserts(
    changes: DataFrame, target: DataFrame | None, table: Table, order: Sequence[str]
) -> DataFrame:
    """Return the first change for each key not in the target, so that an upsert only inserts."""
    first_changes = first_row_per_key(changes, table.keys, order)
    return (
        first_changes
        if target is None
        else first_changes.join(target, list(table.keys), "left_anti")
    )


def upsert(target: DataFrame, reduced: DataFrame, table: Table) -> DataFrame:
    """Merge later stored changes into the target, using a single shuffle of both inputs."""
    rows = conform_to_schema(target, table).union(conform_to_schema(reduced, table))
    return rows.sparkSession.sql(
        _build_merge_sql(table, "{rows}", by_column=False), rows=rows
    )


def overlay(target: DataFrame, reduced: DataFrame, table: Table) -> DataFrame:
    """Return the same rows as ``upsert``, optimized for querying a large target with few changes."""
    frames = {
        "target": conform_to_schema(target, table),
        "changes": conform_to_schema(reduced, table),
    }
    return target.sparkSession.sql(
        overlay_sql(table, "{target}", "{changes}"), **frames
    )


@cache
def overlay_sql(table: Table, target: str, changes: str) -> str:
    """Build the ``overlay`` query for two named relations, suitable for use as a catalog view.

    Only target rows with a changed key are merged. The rest avoid a shuffle as long as the
    changed keys are small enough for Spark to broadcast.
    """
    unchanged_sql, changed_sql = (
        f"SELECT * FROM {target} old {how} JOIN {changes} new ON {_key_join_condition(table)}"
        for how in ("ANTI", "SEMI")
    )
    merged_sql = _build_merge_sql(
        table, f"({changed_sql} UNION ALL SELECT * FROM {changes})", by_column=True
    )
    return f"{unchanged_sql} UNION ALL {merged_sql}"


def drop_superseded(earlier: DataFrame, later: DataFrame, table: Table) -> DataFrame:
    """Drop earlier stored rows that cannot affect the result once a later write is merged in.

    A row is superseded if the later row for its key covers all of its changes from the same source,
    or if it is a stale placeholder. Tables with summed columns keep every row, since counters are
    additive. Only keys and positions are compared.
    """
    if table.summed:
        return earlier
    is_superseded = (
        f"new.{FIRST} <= old.{FIRST} AND new.{LAST} >= old.{LAST} "
        f"AND new.{LAST}.route <= old.{LAST}.route AND old.{OUTRANKED} IS NULL"
    )
    if placeholder_key := table.placeholder_key:
        is_stale = (
            f"old.{placeholder_key} IS NULL AND new.{placeholder_key} IS NOT NULL"
        )
        is_superseded = f"(old.{placeholder_key} <=> new.{placeholder_key} AND {is_superseded}) OR ({is_stale})"
    condition = F.expr(f"{_key_join_condition(table)} AND ({is_superseded})")
    # Use a sort-merge join: a full reload is as large as the table, however well its files compress.
    return earlier.alias("old").join(
        later.hint("merge").alias("new"), condition, "left_anti"
    )


def compact_deltas(deltas: DataFrame, table: Table) -> DataFrame:
    """Compact deltas to one row per key and source, preserving their effect on any target."""
    preserved, updated = _split_preserved_and_updated_columns(table.types, table)
    precedence = f"struct({FIRST}, -{WRITE})"
    aggregates = [
        f"min({precedence}) AS _precedence",
        f"min_by({_struct_sql(FIRST, *preserved)}, {precedence}) AS _kept",
        f"max_by({_struct_sql(LAST, *updated)}, struct({LAST}, {WRITE})) AS _updated",
        f"max_by({SINCE}, struct({LAST}, -{SINCE})) AS {SINCE}",
        *(f"sum({name}) AS {name}" for name in table.summed),
    ]
    # A key's rows will share one write number, so their preserved columns must be identical.
    preserved_values = F.min_by("_kept", "_precedence").over(
        Window.partitionBy(*table.keys)
    )
    return (
        deltas.repartition(*table.keys)
        .groupBy(*table.keys, f"{LAST}.route")
        .agg(*map(F.expr, aggregates))
        .withColumn("_kept", preserved_values)
        .select(*table.keys, "_kept.*", "_updated.*", SINCE, *table.summed)
    )


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, with all columns. Null is treated as a regular key."""
    return _deduplicate_by_key(rows, keys, order, "min_by")


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, with all columns. Null is treated as a regular key."""
    return _deduplicate_by_key(rows, keys, order, "max_by")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], function: str
) -> DataFrame:
    aggregates = [
        _ordered_agg_expr(function, name, *order)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*aggregates)


@cache
def _ordered_agg_expr(function: str, column: str, *order: str) -> Column:
    sort_key = f"struct({', '.join(order)})" if len(order) > 1 else order[0]
    return F.expr(f"{function}(`{column}`, {sort_key}) AS `{column}`")


def _order_to_position_fields(order: Mapping[str, str]) -> dict[str, Column]:
    """Map a feed's ordering columns to the fields of a position struct."""
    numeric_cols = [
        F.unix_micros(name) if data_type == "timestamp" else F.col(name).cast("bigint")
        for name, data_type in order.items()
        if data_type != "string"
    ]
    string_cols = [
        F.col(name) for name, data_type in order.items() if data_type == "string"
    ]
    if len(numeric_cols) > 2 or "string" in list(order.values())[:-1]:
        raise ValueError(f"cannot order changes by {dict(order)}")
    return dict(zip(("_major", "_minor"), numeric_cols or [F.lit(0)])) | dict(
        zip(("_tie",), string_cols)
    )


def _build_position_struct(route: ChangeSource, fields: Mapping[str, Column]) -> Column:
    """Build a position struct in the stored schema, filling missing fields with defaults."""
    all_fields = {"_major": F.lit(0), "_minor": F.lit(0), "_tie": F.lit(""), **fields}
    return F.struct(F.lit(route.value), *all_fields.values()).cast(_POSITION)


def _parent_key_columns(table: Table) -> list[str]:
    """Return the key columns that a placeholder shares with the real rows that replace it."""
    return [key for key in table.keys if key != table.placeholder_key]


def _key_join_condition(table: Table) -> str:
    return " AND ".join(
        f"old.{key} <=> new.{key}" for key in _parent_key_columns(table)
    )


def _struct_sql(*columns: str) -> str:
    return f"struct({', '.join(columns)})"


def _split_preserved_and_updated_columns(
    columns: Iterable[str], table: Table
) -> tuple[list[str], list[str]]:
    """Split the columns into preserved and updated lists, excluding keys and summed columns."""
    candidates = set(columns) - set(table.keys) - set(table.summed)
    value_columns = [name for name in table.types if name in candidates]
    return (
        [name for name in value_columns if not table.updates(name)],
        [name for name in value_columns if table.updates(name)],
    )


def _build_merge_sql(table: Table, rows: str, by_column: bool) -> str:
    """Build the query that merges stored rows by key.

    For each source, the query finds the key's high-water mark (``reached``) and the ``age`` of the
    first write to reach it. The more recently advanced source supplies the updated columns. A
    source that a snapshot records as outranked is treated as older than any write.

    With ``by_column``, each column is aggregated separately so that Spark can prune unused ones.
    Aggregating them together is cheaper when all columns are needed.
    """
    # A write rarely has more than one row per key, so partial aggregation would not reduce the row
    # count and would shuffle an extra copy of the positions for each aggregate.
    rows = (
        f"(SELECT * FROM {rows} DISTRIBUTE BY {', '.join(_parent_key_columns(table))})"
    )
    preserved, updated = _split_preserved_and_updated_columns(table.types, table)
    is_landed = f"{LAST}.route < {ChangeSource.STREAMED.value}"
    aggregates = [f"sum({name}) AS {name}" for name in table.summed]
    for name, is_source in {
        "_landed": is_landed,
        "_streamed": f"NOT {is_landed}",
    }.items():
        position = f"if({is_source}, {LAST}, {OUTRANKED})"
        age = f"if({is_source}, -nvl({SINCE}, 0), 1)"
        aggregates.append(f"max(struct({position} AS reached, {age} AS age)) AS {name}")

    def choose_by_source(if_streamed: str, if_landed: str) -> str:
        return f"if(_streamed.age <= _landed.age, {if_streamed}, {if_landed})"

    def group_columns(*names: str) -> list[Sequence[str]]:
        return [[name] for name in names] if by_column else [names]

    select_exprs = {
        WRITE: "bigint(NULL)",
        SINCE: "-least(_streamed.age, _landed.age)",
        OUTRANKED: choose_by_source("_landed.reached", "_streamed.reached"),
    }
    for i, names in enumerate(group_columns(FIRST, *preserved)):
        aggregates.append(
            f"min_by({_struct_sql(*names)}, struct({FIRST}, -{WRITE})) AS _first{i}"
        )
        select_exprs |= {name: f"_first{i}.{name}" for name in names}
    for i, names in enumerate(group_columns(LAST, *updated)):
        latest_expr = f"max_by({_struct_sql(*names)}, struct({LAST}, {WRITE}))"
        aggregates.append(f"{latest_expr} AS _any{i}")
        aggregates.append(f"{latest_expr} FILTER (WHERE {is_landed}) AS _page{i}")
        select_exprs |= {
            n: choose_by_source(f"_any{i}.{n}", f"_page{i}.{n}") for n in names
        }

    having_clause = ""
    if placeholder_key := table.placeholder_key:
        rows = f"(SELECT * EXCEPT ({placeholder_key}), {', '.join(_placeholder_expansion_sql(placeholder_key))} FROM {rows})"
        having_clause = f"HAVING {placeholder_key} IS NOT NULL OR NOT max(_real)"
    keys = ", ".join(table.keys)
    columns = ", ".join(
        f"{select_exprs.get(name, name)} AS {name}"
        for name in stored_column_types(table)
    )
    return (
        f"SELECT {columns} FROM "
        f"(SELECT {keys}, {', '.join(aggregates)} FROM {rows} GROUP BY {keys} {having_clause})"
    )


def _placeholder_expansion_sql(key: str) -> tuple[str, str]:
    """Build expressions that copy each real row into its placeholder's group to mark it stale."""
    return (
        f"{key} IS NOT NULL AS _real",
        f"explode(array_distinct(array({key}, NULL))) AS {key}",
    )


def _aggregate_by_key(
    rows: DataFrame, table: Table, aggregates: list[Column]
) -> DataFrame:
    """Aggregate by key, summing counters and dropping stale placeholders."""
    aggregates = aggregates + [F.sum(name).alias(name) for name in table.summed]
    placeholder_key = table.placeholder_key
    if placeholder_key is None:
        return rows.groupBy(*table.keys).agg(*aggregates)
    other_columns = [f"`{name}`" for name in rows.columns if name != placeholder_key]
    expanded = rows.selectExpr(
        *other_columns, *_placeholder_expansion_sql(placeholder_key)
    )
    # A placeholder group with a copied row is dropped, so null the copy's values to cut shuffle size.
    is_original = F.expr(f"{placeholder_key} IS NOT NULL OR NOT _real")
    value_columns = [name for name in rows.columns if name not in table.keys]
    expanded = expanded.withColumns(
        {name: F.when(is_original, expanded[name]) for name in value_columns}
    )
    merged = expanded.groupBy(*table.keys).agg(
        *aggregates, F.max("_real").alias("_real")
    )
    return merged.filter(is_original).drop("_real")
