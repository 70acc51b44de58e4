"""Helpers for building test feeds and comparing results. All names and addresses are fictitious."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslake import duckdb_sql
from opslake.sources.landing import Feed
from opslake.tables import Table

BASE_DN = "DC=corp,DC=example"


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc)


def day(day_of_month: int) -> datetime:
    return at(f"2024-01-{day_of_month:02d}")


def make_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    assert all(set(record) <= set(arrow_schema.names) for record in records)
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema_source: Table | Feed | str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from records, filling missing columns with nulls."""
    schema = getattr(schema_source, "columns", None) or getattr(
        schema_source, "schema", schema_source
    )
    return spark.createDataFrame(
        make_arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_feed(folder: str, feed: Feed, records: list[dict] | pa.Table) -> None:
    """Append one Parquet file to a feed in a landing folder."""
    feed_dir = Path(folder) / f"{feed.name}.parquet"
    feed_dir.mkdir(parents=True, exist_ok=True)
    table = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(feed.schema, records)
    )
    # Streams skip hidden files, so writing to one and renaming it prevents partial reads.
    temp_path = feed_dir / f".{uuid.uuid4().hex}"
    pq.write_table(table, temp_path)
    temp_path.rename(feed_dir / f"{temp_path.name[1:]}.parquet")


def read_feed(folder: str, feed: Feed) -> pa.Table:
    return pq.read_table(f"{folder}/{feed.name}.parquet")


def make_directory_entry(
    rdn: str, kind: str = "user", exported: int = 1, **attributes
) -> dict:
    """Build a directory entry under ``BASE_DN``. String attributes become single-element lists."""
    normalized_attrs = {
        name: [v] if isinstance(v, str) else v for name, v in attributes.items()
    }
    return {
        "dn": f"{rdn},{BASE_DN}",
        "exported_at": day(exported),
        "object_class": [kind],
        **normalized_attrs,
    }


def make_page(page_id: int, body: dict | str | None, **columns) -> dict:
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "page_id": page_id,
        "fetched_at": day(page_id),
        "body": body_text,
        **columns,
    }


def make_message(
    topic: str, offset: int, value: dict | bytes | None, partition: int = 0
) -> dict:
    return {
        "topic": topic,
        "partition_no": partition,
        "msg_offset": offset,
        "published_at": day(offset),
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def _normalize_value(value):
    if isinstance(value, datetime):
        tz_aware = value if value.tzinfo else value.replace(tzinfo=timezone.utc)
        return tz_aware.astimezone(timezone.utc)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    return value


def to_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, also converting arrays and structs to tuples."""
    if columns:
        result = result.select(list(columns))
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(map(_normalize_value, table.to_pylist()))


def assert_rows(result: DataFrame, columns: str, expected: list[tuple]) -> None:
    """Assert that the space-separated columns contain exactly the expected rows, in any order."""
    assert to_multiset(result, *columns.split()) == Counter(
        _normalize_value(list(row)) for row in expected
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def run_duckdb_query(folder: str, query_name: str) -> pa.Table:
    """Run one of the library's DuckDB queries against a landing folder and return the result."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return conn.sql(duckdb_sql.statement(query_name)).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
