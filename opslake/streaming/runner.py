"""Helpers for running Structured Streaming queries that write to a store."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from opslake.sources.landing import TOPIC_MESSAGES, Landing
from opslake.sources.store import Store
from opslake.topics import Topic

MessageSource = str | Landing | DataFrame | Callable[[Sequence[Topic]], DataFrame]

TRIGGER_INTERVAL = "5 seconds"


def read_message_stream(
    spark: SparkSession, messages: MessageSource, topics: Sequence[Topic] = ()
) -> DataFrame:
    """Return a message stream from a landing folder, a DataFrame or a topic subscription function."""
    if isinstance(messages, DataFrame):
        return messages
    if callable(messages):
        return messages(topics)
    return Landing.at(spark, messages).stream(TOPIC_MESSAGES)


def run_stream(
    stream_df: DataFrame,
    store: Store,
    checkpoint_name: str,
    apply_batch: Callable[[DataFrame, int], None],
    follow: bool = False,
) -> None:
    """Call ``apply_batch`` on each micro-batch of new or updated rows.

    Progress is checkpointed in the store under ``checkpoint_name``, so the next run resumes from
    there and replays any interrupted batch. Blocks until all available data is processed or, with
    ``follow``, until the query is stopped.
    """
    trigger = {"processingTime": TRIGGER_INTERVAL} if follow else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(apply_batch)
        .outputMode("update")
        .option("checkpointLocation", store.checkpoint_folder(checkpoint_name))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
