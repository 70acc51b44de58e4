"""Corpus-wide passage deduplication using content-defined chunking of lines.

Chunk boundaries depend only on neighboring lines, so a passage is chunked the same way wherever it
appears. Uses only built-in Spark functions.

Candidate duplicates are found by shuffling hashes only. Text is shuffled just for those candidate
chunks, after map-side aggregation, for an exact byte comparison. The documents themselves are
shuffled once, by row key, so neither a hot source nor a very common passage causes partition skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.rows import row_key, unique_column_name
from opslake.operators import joins
from opslake.operators.frames import with_computed_once

# Prime modulus of the polynomial rolling hash, small enough that products fit in 64 bits.
_MODULUS = 2**31 - 1
_BASE = 1_000_003


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_bytes: int = 100,
    window: int = 2,
    min_lines: int = 2,
    min_words: int = 51,
) -> DataFrame:
    """Remove duplicate chunks, keeping the first occurrence by document ID and then line number.

    A run of duplicate chunks is removed if it has at least ``min_lines`` non-blank lines, which
    preserves a lone heading or closing brace. It is also removed if it has at least ``min_words``
    words, since an unwrapped paragraph is a single line. Lines are never split, so a duplicate
    passage within a longer line is kept. See ``chunk_lines`` for the other parameters.

    All rows are returned with their text updated. Adds ``removed_lines``, a count, and
    ``removed_spans``, the 1-based ``first`` and ``last`` line of each span in the original text.
    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Identical rows
    are treated as one document and get the same result. Null IDs sort first, and distinct rows
    that share an ID are ordered by content hash.
    """
    # This key makes both joins below read every column, which lets them reuse one shuffle.
    hashable_cols = [
        name
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    doc_key = row_key(id_column, *hashable_cols)
    texts = docs.select(doc_key.alias("doc"), F.col(text_column).alias("text"))
    chunks = chunk_lines(texts, chunk_bytes, window)
    hash_counts = joins.build_lookup(chunks, "hash", copies=F.count("*"))
    candidates = joins.join_lookup(
        chunks, "hash", hash_counts.filter("copies > 1"), "left_semi"
    )

    spans_col = unique_column_name(docs, "spans")
    lines_col = unique_column_name(docs, "lines")

    def join_spans_to_docs(chunks_df: DataFrame, how: str) -> DataFrame:
        key_col = unique_column_name(docs, "owner")
        spans_by_doc = chunks_df.groupBy(F.col("doc").alias(key_col)).agg(
            F.sort_array(F.collect_set(F.struct("start", "stop"))).alias(spans_col)
        )
        df = docs.join(
            spans_by_doc.hint("shuffle_hash"), doc_key == F.col(key_col), how
        ).drop(key_col)
        return with_computed_once(
            df, lines_col, F.when(F.isnotnull(spans_col), F.split(text_column, "\n"))
        )

    def add_chunk_bytes(span: Column) -> Column:
        chunk_text = F.array_join(
            _slice_lines(F.col(lines_col), span.start, span.stop), "\n"
        )
        return span.withField("bytes", chunk_text.cast("binary"))

    first_occurrences = (
        join_spans_to_docs(candidates, "inner")
        .select(
            doc_key.alias("doc"),
            F.transform(spans_col, add_chunk_bytes).alias("chunks"),
        )
        .select("doc", F.inline_outer("chunks"))
        .groupBy("bytes")
        .agg(F.min(F.struct("doc", "start")).alias("first"))
        .select("first.*")
    )
    df = join_spans_to_docs(
        candidates.join(first_occurrences, ["doc", "start"], "left_anti"), "left"
    )
    ranges_col = unique_column_name(docs, "cuts")
    df = with_computed_once(
        df,
        ranges_col,
        _stretches(F.col(spans_col), F.col(lines_col), min_lines, min_words),
    )
    return df.withColumns(
        _remove_line_ranges(text_column, F.col(lines_col), F.col(ranges_col))
    ).drop(spans_col, lines_col, ranges_col)


def chunk_lines(texts: DataFrame, chunk_bytes: int = 100, window: int = 2) -> DataFrame:
    """Split each ``doc``'s ``text`` into line ranges [``start``, ``stop``), each with a ``hash``.

    A line starts a new chunk if the rolling hash of the last ``window`` line hashes, modulo
    ``chunk_bytes``, is at most the byte length of that line or the previous one. Short lines are
    thus grouped into chunks of roughly ``chunk_bytes``, and a line at least that long always forms
    its own chunk.
    """

    def get_line_stats(line: Column) -> Column:
        line_hash = F.pmod(F.xxhash64(line), F.lit(_MODULUS))
        return F.struct(line_hash.alias("hash"), F.octet_length(line).alias("size"))

    def is_boundary(line_no: Column) -> Column:
        rolling_hash = F.lit(0).cast("bigint")
        for offset in range(window, 0, -1):
            line_hash = F.coalesce(F.get("marks", line_no - offset)["hash"], F.lit(0))
            rolling_hash = (rolling_hash * _BASE + line_hash) % _MODULUS
        size = F.greatest(
            F.get("marks", line_no - 2)["size"], F.get("marks", line_no - 1)["size"]
        )
        return (
            (line_no == 1)
            | (line_no > F.size("marks"))
            | (rolling_hash % chunk_bytes <= size)
        )

    def build_chunk(stop: Column, index: Column) -> Column:
        start = F.get("bounds", index)
        chunk_hash = _chunk_hash(_slice_lines(F.col("lines"), start, stop))
        return F.struct(
            start.alias("start"), stop.alias("stop"), chunk_hash.alias("hash")
        )

    df = with_computed_once(
        texts.filter(F.isnotnull("text")), "lines", F.split("text", "\n")
    )
    df = with_computed_once(df, "marks", F.transform("lines", get_line_stats))
    line_numbers = F.sequence(F.lit(1), F.size("marks") + 1)
    df = with_computed_once(df, "bounds", F.filter(line_numbers, is_boundary))
    return df.select(
        "doc",
        F.inline(F.transform(F.slice("bounds", 2, F.size("bounds")), build_chunk)),
    )


def _chunk_hash(lines: Column) -> Column:
    return F.xxhash64(lines)


def _slice_lines(lines: Column, start: Column, stop: Column) -> Column:
    return F.slice(lines, start, stop - start)


def _stretches(spans: Column, lines: Column, min_lines: int, min_words: int) -> Column:
    """Merge adjacent sorted spans and return those long enough to be removed."""

    def meets_min_length(span: Column) -> Column:
        span_lines = _slice_lines(lines, span.start, span.stop)
        non_blank_count = F.size(F.filter(span_lines, lambda line: line.rlike(r"\S")))
        word_count = F.regexp_count(F.array_join(span_lines, " "), F.lit(r"\S+"))
        return (non_blank_count >= min_lines) | (word_count >= min_words)

    merged_spans = F.zip_with(
        F.array_except(spans.start, spans.stop),
        F.array_except(spans.stop, spans.start),
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    return F.coalesce(F.filter(merged_spans, meets_min_length), F.array())


def _remove_line_ranges(
    text_column: str, lines: Column, ranges: Column
) -> dict[str, Column]:
    retained_segments = F.zip_with(
        F.array_prepend(ranges.stop, 1),
        F.array_append(ranges.start, F.size(lines) + 1),
        lambda start, stop: _slice_lines(lines, start, stop),
    )
    deduplicated_text = F.array_join(F.flatten(retained_segments), "\n")
    return {
        text_column: F.when(F.size(ranges) > 0, deduplicated_text).otherwise(
            F.col(text_column)
        ),
        "removed_lines": F.aggregate(
            ranges, F.lit(0), lambda acc, span: acc + span.stop - span.start
        ),
        "removed_spans": F.transform(
            ranges,
            lambda span: F.struct(
                span.start.alias("first"), (span.stop - 1).alias("last")
            ),
        ),
    }
