"""Encoding, validation and decoding of keyed JSON messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions.json_fields import (
    allow_duplicate_keys,
    extract_field,
    extract_flag,
    to_json_object,
    parse_json_strict,
    extract_scalar_text,
)
from opslake.functions.text import is_null_or_empty
from opslake.operators.frames import named, with_parsed_json
from opslake.operators.rejects import filter_valid
from opslake.topics import Topic

# Columns that uniquely identify a message, and the order in which a topic's messages are applied.
MESSAGE_ID_COLUMNS = ("topic", "partition_no", "msg_offset")
MESSAGE_ORDER = ("msg_offset", "partition_no")


def encode(
    records: DataFrame, topic: Topic, key: Column, *lineage_columns: Column | str
) -> DataFrame:
    """Serialize each record as a keyed JSON message, using the topic fields present in the input.

    The ``lineage_columns`` are passed through alongside the message to identify its origin.
    """
    input_columns = set(records.columns)
    fields = [
        F.col(c).alias(topic.field_of(c)) for c in topic.types if c in input_columns
    ]
    return records.select(
        F.lit(topic.name).alias("topic"),
        key.cast("string").cast("binary").alias("msg_key"),
        to_json_object(*fields).cast("binary").alias("msg_value"),
        *lineage_columns,
    )


def filter_by_topics(messages: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Return the messages that belong to the given topics."""
    return messages.filter(F.col("topic").isin([topic.name for topic in topics]))


def validate_messages(messages: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Return the topics' messages with a parsed ``record`` and a rejection ``reason``, if any."""
    allow_duplicate_keys(messages.sparkSession)
    parsed = with_parsed_json(
        filter_by_topics(messages, topics), "record", _parse_message_value()
    )
    return parsed.withColumn("reason", _rejection_reason(tuple(topics)))


def decode(validated: DataFrame, topic: Topic) -> DataFrame:
    """Decode the topic's valid messages into typed rows. Missing and malformed fields are null."""
    topic_messages = filter_by_topics(filter_valid(validated), [topic])
    return topic_messages.select(
        *MESSAGE_ORDER, "published_at", *_decode_columns(topic)
    )


def count_messages_by_topic(validated: DataFrame) -> DataFrame:
    """Count distinct accepted and rejected messages per topic, with their publish time range."""
    deduplicated = validated.select(
        *MESSAGE_ID_COLUMNS, "published_at", "reason"
    ).distinct()
    return deduplicated.groupBy("topic").agg(
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count("reason").alias("refused"),
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
    )


@cache
def _parse_message_value() -> Column:
    text = F.col("msg_value").cast("string")
    is_object = F.is_valid_utf8(text) & text.rlike(r"\A\s*\{")
    return F.when(is_object, parse_json_strict(text))


@cache
def _rejection_reason(topics: tuple[Topic, ...]) -> Column:
    record = F.col("record")
    reason = F.when(record.isNull(), "unparsable")
    for topic in topics:
        matches_topic = F.col("topic") == topic.name
        placeholder_key = topic.table.placeholder_key
        for column in (*topic.table.keys, *topic.required):
            value = extract_field(record, topic.field_of(column))
            if column != placeholder_key:
                is_missing = (
                    value.isNull() if placeholder_key else is_null_or_empty(value)
                )
                reason = reason.when(matches_topic & is_missing, "missing_field")
            if topic.table.types[column] == "bigint":
                reason = reason.when(
                    matches_topic & value.try_cast("bigint").isNull(), "bad_id"
                )
    return reason


@cache
def _decode_columns(topic: Topic) -> list[Column]:
    record = F.col("record")
    passthrough_columns = {
        "raw_payload": F.col("msg_value").cast("string"),
        "source_raw": extract_field(record, "source_raw"),
        "last_seen_at": F.col("published_at"),
    }

    def decode_column(column: str, data_type: str) -> Column:
        if column in passthrough_columns:
            return passthrough_columns[column]
        if column in topic.false_if_absent:
            return extract_flag(record, topic.field_of(column))
        if data_type == "string" and column not in topic.table.keys:
            value = extract_scalar_text(record, topic.field_of(column))
        else:
            value = extract_field(record, topic.field_of(column), data_type)
        return F.lower(value) if column in topic.lower_cased else value

    return named(
        {
            column: decode_column(column, data_type)
            for column, data_type in topic.types.items()
        }
    )
