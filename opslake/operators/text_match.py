"""Substring matching between words and texts without a cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_value_by_substring(words: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each ``word`` with the minimum ``value`` of the rows whose ``text`` contains it.

    Matching is literal. Words have no spaces, so any match lies within a single space-separated
    token. Each distinct token is expanded into n-grams of the same lengths as the words, and these
    are equi-joined to the words. The cost scales with the number of distinct tokens, regardless of
    how many word/text pairs match. Empty and unmatched words are omitted.
    """
    min_value = F.min("value").alias("value")
    words = words.filter(F.col("word") != "").select("word").distinct()
    # The number of distinct lengths is bounded by the byte length of the longest word.
    word_lengths = words.agg(F.collect_set(F.octet_length("word"))).scalar()

    tokens = texts.filter(F.col("value").isNotNull())
    tokens = tokens.select(F.explode(F.split("text", " ")).alias("token"), "value")
    tokens = tokens.groupBy("token").agg(min_value).withColumn("lengths", word_lengths)
    ngram_lengths = F.expr("filter(lengths, length -> length <= octet_length(token))")
    # Byte slicing takes constant time, and UTF-8 bytes only match on character boundaries.
    distinct_ngrams = F.expr(
        "array_distinct(transform(sequence(1, octet_length(bytes) - length + 1),"
        " start -> string(substr(bytes, start, length))))"
    )
    token_bytes = F.col("token").cast("binary").alias("bytes")
    ngrams = (
        tokens.select(token_bytes, "value", F.explode(ngram_lengths).alias("length"))
        .select(F.explode(distinct_ngrams).alias("word"), "value")
        .groupBy("word")
        .agg(min_value)
    )
    return ngrams.join(words, "word", "left_semi")
