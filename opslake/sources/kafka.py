"""Kafka source and sink for the topics. Requires Spark's ``spark-sql-kafka`` package."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.topics import CONSUMED_TOPICS, Topic

# Maps Kafka connector columns to their names in the topic_messages feed.
_COLUMNS = {
    "offset": "msg_offset",
    "topic": "topic",
    "partition": "partition_no",
    "timestamp": "published_at",
    "key": "msg_key",
    "value": "msg_value",
}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the ``topic_messages`` feed schema."""
    return records.select(
        *(F.col(kafka_col).alias(feed_col) for kafka_col, feed_col in _COLUMNS.items())
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert topic log messages to Kafka connector records.

    Kafka preserves per-key ordering only within a single producer, so each key is routed to one
    task. Messages without a key need no ordering and are distributed by offset.
    """
    is_keyless = F.coalesce(F.length("msg_key"), F.lit(0)) == 0
    return (
        messages.repartition(
            "topic", "msg_key", F.when(is_keyless, F.col("msg_offset"))
        )
        .sortWithinPartitions("msg_offset")
        .select(
            "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
    )


def read_stream(
    spark: SparkSession,
    servers: str,
    topics: Sequence[Topic] = CONSUMED_TOPICS,
    messages_per_batch: int = 100_000_000,
) -> DataFrame:
    """Stream the topics from their earliest offsets.

    The result can be passed to a consumer in place of a landing directory.
    """
    return from_kafka_records(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topic.name for topic in topics))
        .options(startingOffsets="earliest", maxOffsetsPerTrigger=messages_per_batch)
        .load()
    )


def send(messages: DataFrame, servers: str) -> None:
    """Publish topic log messages to their Kafka topics with at-least-once delivery."""
    writer = to_kafka_records(messages).write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).save()
