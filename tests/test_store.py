"""Merge and store tests: results match applying changes sequentially, for any batching or order."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from opslake.operators import merge
from opslake.sources import files
from opslake.sources.store import MissingTable, Store
from opslake.tables import Table
from tests.helpers import assert_rows, get_executed_plan, make_df

TEST_TABLE = Table(
    "things", "id string, origin string, state string", keys=("id",), kept=("origin",)
)
CHANGE_SCHEMA = "id string, origin string, state string, step bigint, tie string"
ORDER_COLUMNS = ("step", "tie")


def reduced(spark, *changes, **options):
    records = [
        dict(zip(["id", "origin", "state", "step", "tie"], change))
        for change in changes
    ]
    return merge.collapse_changes(
        make_df(spark, CHANGE_SCHEMA, records), TEST_TABLE, ORDER_COLUMNS, **options
    )


def apply_changes_sequentially(changes):
    rows_by_key = {}
    for key, origin, state, *_ in sorted(changes, key=lambda change: change[3:]):
        rows_by_key[key] = (key, rows_by_key.get(key, (key, origin))[1], state)
    return list(rows_by_key.values())


@pytest.mark.parametrize("max_deltas", [2, 200])
def test_late_and_duplicate_batches_match_sequential_result(
    spark, tmp_path, max_deltas
):
    rng = random.Random(max_deltas)
    keys = [None, *"abcdefghijklmnop"]
    values = [None, "", "x", "y"]
    changes = [
        (rng.choice(keys), rng.choice(values), rng.choice(values), step, tiebreaker)
        for step in range(-10, 10)
        for tiebreaker in ("Z", "a", "é")
    ]
    deliveries = changes + rng.sample(changes, 20)
    rng.shuffle(deliveries)
    store = Store(spark, str(tmp_path), max_deltas=max_deltas)
    for start in range(0, len(deliveries), 20):
        store.upsert(TEST_TABLE, reduced(spark, *deliveries[start : start + 20]))
        assert_rows(
            store.read(TEST_TABLE),
            "id origin state",
            apply_changes_sequentially(deliveries[: start + 20]),
        )

    current_state_df = merge.current_state(
        spark.createDataFrame(deliveries, CHANGE_SCHEMA), TEST_TABLE, ORDER_COLUMNS
    )
    assert_rows(
        current_state_df, "id origin state", apply_changes_sequentially(changes)
    )
    assert bool(store.superseded(TEST_TABLE)) == (max_deltas == 2)


@pytest.mark.parametrize("tidying", ["none", "condensing", "compacting"])
def test_most_recently_updated_source_wins_and_replays_are_idempotent(
    spark, store, tidying
):
    landed = merge.ChangeSource.LANDED
    streamed = merge.ChangeSource.STREAMED
    steps = [
        (streamed, 1, "first message", "first message"),
        (landed, 9, "new page", "new page"),
        (streamed, 1, "first message", "new page"),
        (streamed, 2, "new message", "new message"),
        (landed, 9, "new page", "new message"),
        (landed, 10, "newer page", "newer page"),
        (landed, 10, "looked up anew", "looked up anew"),
    ]
    store = Store(spark, store.root, max_deltas=2 if tidying == "condensing" else 99)
    store.replace(
        TEST_TABLE,
        make_df(spark, TEST_TABLE, [{"id": "a", "origin": "seed", "state": "seed"}]),
    )
    for source, position, state, expected in steps:
        store.upsert(
            TEST_TABLE, reduced(spark, ("a", state, state, position, ""), route=source)
        )
        if tidying == "compacting":
            store.compact(TEST_TABLE)
        assert_rows(store.read(TEST_TABLE), "origin state", [("seed", expected)])


def test_correction_to_streamed_row_survives_delta_compaction(spark, store):
    store = Store(spark, store.root, max_deltas=3)
    store.replace(TEST_TABLE, spark.range(1))
    store.upsert(TEST_TABLE, reduced(spark, ("a", "stale", "page", 1, "")))
    store.upsert(
        TEST_TABLE,
        reduced(spark, ("a", "x", "message", 1, ""), route=merge.ChangeSource.STREAMED),
    )
    stored_df = store.read_with_history(TEST_TABLE).filter("id = 'a'")
    store.upsert(TEST_TABLE, stored_df.withColumn("origin", F.lit("corrected")))
    assert len(store.superseded(TEST_TABLE)) == 3
    assert_rows(
        store.read(TEST_TABLE).filter("id = 'a'"),
        "origin state",
        [("corrected", "message")],
    )


def test_small_upserts_do_not_rewrite_snapshot_or_relist_table_directory(
    spark, store, monkeypatch
):
    listed_paths = []
    original_children = files.children
    monkeypatch.setattr(
        files,
        "children",
        lambda s, path: listed_paths.append(path) or original_children(s, path),
    )
    writer = Store(spark, store.root, max_deltas=3)
    writer.replace(TEST_TABLE, spark.range(1_000))
    assert store.read(TEST_TABLE).count() == 1_000
    for step in range(8):
        writer.upsert(TEST_TABLE, reduced(spark, (f"new {step}", "x", "y", step, "")))
    assert listed_paths.count(f"{store.root}/things") == 2
    dir_names = [path.name for path in Path(store.root, "things").iterdir()]
    assert sum("snapshot" in name for name in dir_names) == 1
    assert len(dir_names) - len(store.superseded(TEST_TABLE)) <= 3
    assert store.read(TEST_TABLE).count() == 1_008


def test_latest_overwrite_replaces_insert_only_columns(spark, store):
    store.upsert(TEST_TABLE, reduced(spark, ("a", "first", "first", 1, "")))
    store.upsert(
        TEST_TABLE, reduced(spark, ("a", "third", "third", 3, ""), overwrite=True)
    )
    store.upsert(
        TEST_TABLE, reduced(spark, ("a", "second", "second", 2, ""), overwrite=True)
    )
    assert_rows(store.read(TEST_TABLE), "origin state", [("third", "third")])


def test_failed_write_leaves_table_unchanged(spark, store):
    store.upsert(TEST_TABLE, reduced(spark, ("a", "x", "old", 1, "")))
    update_df = reduced(spark, ("a", "y", "new", 2, ""))
    with pytest.raises(Exception, match="lost"):
        store.upsert(
            TEST_TABLE,
            update_df.withColumn("state", F.raise_error("lost").cast("string")),
        )

    reopened_store = Store(spark, store.root)
    assert_rows(reopened_store.read(TEST_TABLE), "state", [("old",)])
    assert reopened_store.upsert(TEST_TABLE, update_df) == 1
    assert_rows(reopened_store.read(TEST_TABLE), "origin state", [("x", "new")])


def test_small_upsert_does_not_rewrite_or_shuffle_table(spark, store):
    store.replace(TEST_TABLE, spark.range(1_000))
    store.upsert(TEST_TABLE, reduced(spark, ("7", "x", "new", 1, "")))
    delta_path = Path(store.root, "things", "00000002-delta")
    assert spark.read.parquet(str(delta_path)).count() == 1
    plan = get_executed_plan(store.read(TEST_TABLE).select("state"))
    assert "SortMergeJoin" not in plan and "origin" not in plan
    assert store.read(TEST_TABLE).count() == 1_000


def test_full_reload_skips_merge_and_rewrite(spark, store):
    writer = Store(spark, store.root, min_merge_bytes=0)
    initial_changes = [("a", "first", "old", 1, ""), (None, "first", "old", 1, "")]
    reload_changes = [
        *initial_changes,
        ("a", "second", "new", 2, ""),
        ("b", "first", "new", 2, ""),
    ]
    writer.upsert(TEST_TABLE, reduced(spark, *initial_changes))
    before_df = store.read(TEST_TABLE)
    assert writer.upsert(TEST_TABLE, reduced(spark, *reload_changes)) == 3
    assert len(list(Path(store.root, "things").glob("*/_SUCCESS"))) == 2
    for reader in (writer, store):
        assert "Exchange" not in get_executed_plan(reader.read(TEST_TABLE))
        assert_rows(
            reader.read(TEST_TABLE),
            "id origin state",
            apply_changes_sequentially(reload_changes),
        )
    assert_rows(
        before_df, "id origin state", apply_changes_sequentially(initial_changes)
    )

    late_change = ("b", "earliest", "stale", 0, "")
    store.upsert(TEST_TABLE, reduced(spark, late_change))
    for reader in (writer, store):
        assert_rows(
            reader.read(TEST_TABLE),
            "id origin state",
            apply_changes_sequentially([*reload_changes, late_change]),
        )
        assert reader.superseded(TEST_TABLE) == [
            f"{store.root}/things/00000001-snapshot"
        ]


@pytest.mark.parametrize(
    "missing", range(3), ids=["first change", "last change", "key"]
)
def test_partial_reload_preserves_existing_data(spark, store, missing):
    changes = [
        ("a", "first", "old", 1, ""),
        ("a", "second", "new", 2, ""),
        ("b", "x", "y", 1, ""),
    ]
    store.upsert(TEST_TABLE, reduced(spark, *changes))
    store.upsert(
        TEST_TABLE, reduced(spark, *changes[:missing], *changes[missing + 1 :])
    )
    assert_rows(
        store.read(TEST_TABLE), "id origin state", apply_changes_sequentially(changes)
    )


def test_replayed_batch_is_not_double_counted_even_after_compaction(spark, tmp_path):
    hits_table = Table("hits", "id string, hits bigint", keys=("id",), summed=("hits",))
    batch_df = merge.collapse_changes(
        make_df(spark, hits_table, [{"id": "a", "hits": 1}] * 2), hits_table
    )
    for batch_id in (0, 0, 1, 1, 2, 2):
        store = Store(spark, str(tmp_path), max_deltas=2)
        store.upsert(hits_table, batch_df, batch_id)
    store.compact(hits_table)
    store.upsert(hits_table, batch_df, 2)
    assert_rows(store.read(hits_table), "hits", [(6,)])


def test_schema_evolution_adds_columns_with_defaults(spark, store):
    evolved_table = Table(
        "things",
        f"{TEST_TABLE.columns}, flagged boolean, note string",
        keys=("id",),
        defaults={"flagged": False},
    )
    store.upsert(TEST_TABLE, reduced(spark, ("a", "x", "old", 1, "")))
    store.upsert(TEST_TABLE, reduced(spark, ("b", "x", "old", 1, "")))
    expected = [("a", False, None), ("b", False, None)]

    reopened_store = Store(spark, store.root)
    assert_rows(reopened_store.read(evolved_table), "id flagged note", expected)
    reopened_store.ensure(evolved_table)
    reopened_store.ensure(evolved_table)
    written_paths = sorted(Path(store.root, "things").iterdir())
    assert len(written_paths) == 3
    assert_rows(spark.read.parquet(str(written_paths[-1])), "id flagged note", expected)


def test_append_keeps_and_replace_drops_existing_rows(spark, store):
    events_table = Table("events", "id bigint")
    assert [store.append(events_table, spark.range(2)) for _ in range(2)] == [2, 2]
    before_df = store.read(events_table)
    store.replace(events_table, spark.range(5, 6))
    assert_rows(before_df, "id", [(0,), (1,), (0,), (1,)])
    assert_rows(store.read(events_table), "id", [(5,)])


def test_missing_table_raises_on_read_and_is_created_by_ensure(store):
    with pytest.raises(MissingTable, match="things"):
        store.read(TEST_TABLE)
    store.ensure(TEST_TABLE)
    assert store.read(TEST_TABLE).dtypes == list(TEST_TABLE.types.items())
    assert store.read(TEST_TABLE).isEmpty()
