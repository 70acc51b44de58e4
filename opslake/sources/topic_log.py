"""A Parquet-backed topic log that can replace a message broker or stage messages for one.

The log is written to a store as its ``topic_messages`` feed, so consumers can use that store as
their landing zone. Each run adds a directory partitioned by topic.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.sources import files
from opslake.sources.landing import TOPIC_MESSAGES, Landing
from opslake.sources.store import Store

PARTITIONS_PER_TOPIC = 64

_RUN_DIR_PATTERN = re.compile(r"run-\d{10}")
_NEXT_OFFSET_PREFIX = "_next-offset-"


def range_partition_and_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition the DataFrame by the given columns and sort within each partition.

    Publishers call this before unpacking and encoding, so messages are never shuffled. Unlike hash
    partitioning by key, it keeps a hot key's messages in order without sending them to one task.
    """
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def append_messages(store: Store, messages: DataFrame) -> DataFrame:
    """Append messages to the store's topic log and return them as read back from storage.

    Offsets increase monotonically in row order and across runs, but are not consecutive.
    """
    landing = Landing(store.spark, store.root)
    log_dir = landing.path(TOPIC_MESSAGES)
    runs = sorted(
        filter(_RUN_DIR_PATTERN.fullmatch, files.children(store.spark, log_dir))
    )
    start_offset = _read_next_offset(landing, runs)
    records = messages.withColumns(
        {
            "msg_offset": F.monotonically_increasing_id() + start_offset,
            "partition_no": F.pmod(F.hash("msg_key"), PARTITIONS_PER_TOPIC),
            "published_at": F.current_timestamp(),
        }
    )
    run_dir = (
        f"{log_dir}/run-{int(runs[-1].removeprefix('run-')) + 1 if runs else 1:010d}"
    )
    records.withColumn("output", F.col("topic")).write.partitionBy("output").parquet(
        run_dir
    )
    written_df = store.spark.read.schema(records.schema).parquet(
        run_dir, recursiveFileLookup=True
    )
    files.touch(
        store.spark,
        f"{run_dir}/{_NEXT_OFFSET_PREFIX}{_compute_next_offset(written_df) or start_offset}",
    )
    return written_df


def _read_next_offset(landing: Landing, runs: list[str]) -> int:
    """Read the next offset from the last run's marker file.

    The log is scanned only if that run was interrupted before writing the marker.
    """
    log_dir = landing.path(TOPIC_MESSAGES)
    for name in files.children(landing.spark, f"{log_dir}/{runs[-1]}") if runs else ():
        if name.startswith(_NEXT_OFFSET_PREFIX):
            return int(name.removeprefix(_NEXT_OFFSET_PREFIX))
    return (
        _compute_next_offset(landing.read(TOPIC_MESSAGES))
        if files.exists(landing.spark, log_dir)
        else 0
    )


def _compute_next_offset(messages: DataFrame) -> int:
    return messages.agg(F.max("msg_offset") + 1).first()[0] or 0
