"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Documents and benchmark items are canonicalised into templates, and their token windows are joined
on a hash. Windows that match at the same offset between a document and an item form an alignment.
An alignment is valid if its slots are bound consistently: each value in the item maps to a single
value in the document, and distinct names stay distinct.

A bounded-size bitmap of the benchmark's window hashes filters out nearly all corpus windows before
the shuffle. It has no false negatives, and the benchmark itself is not broadcast, so it can be
arbitrarily large. Texts are never shuffled, and every group is bounded by the length of one item.

Common phrases such as "which of the following is true" occur in many items and many documents.
When such a phrase is too short to establish a match by itself, it is joined only for candidate
document-item pairs that already share a rarer window. This also introduces no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm import templates
from opslake.llm.kernels import map_texts
from opslake.llm.rows import row_key, unique_column_name
from opslake.operators import joins
from opslake.session import reliable_checkpoint

_BITS_PER_WINDOW = 1024
_MAX_BITMAP_BITS = 1 << 28
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows are ``window`` tokens long. A shorter item forms a single window, unless it has fewer
    than ``min_item_tokens`` tokens, in which case it is too short to be evidence and is ignored.
    A window with slots needs at least ``min_words`` literal words. A document contains an item if
    matching windows cover at least ``min_tokens`` or ``min_share`` of the item's tokens.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_words: int = 3
    min_tokens: int = 13
    min_share: float = 0.6

    def met_by(self, matched_tokens: Column, length: Column) -> Column:
        """Return whether ``matched_tokens`` meets either threshold for an item of ``length``."""
        return (matched_tokens >= self.min_tokens) | (
            matched_tokens / length >= self.min_share
        )


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return a row per document id and benchmark ``item_id`` whose ``text`` the document contains.

    ``matched_tokens`` and ``share`` measure how much of the item matched, and ``reparameterised``
    indicates whether any slot value differs. Null and empty texts never match, on either side.
    Rows that share an id, including a null id, are evaluated together.
    """
    canonicaliser = templates.Canonicaliser(matching.min_words)

    def extract_windows(column: str, **options: object) -> Column:
        kernel = partial(canonicaliser.windows, **options)
        return map_texts(
            F.col(column), kernel, templates.WINDOWS_SCHEMA, _SLICE_BYTES
        ).alias("windows")

    allowed_widths = range(
        min(matching.min_item_tokens, matching.window), matching.window + 1
    )
    item_windows = reliable_checkpoint(
        benchmark.select("item_id", extract_windows("text", widths=allowed_widths))
        .select("item_id", F.inline("windows"))
        .filter(F.col("width") == F.least("length", F.lit(matching.window)))
        .distinct()
    )
    count, widths = item_windows.agg(F.count("*"), F.collect_set("width")).first()
    doc_windows = extract_windows(
        text_column,
        widths=widths or [matching.window],
        bitmap=_build_hash_bitmap(item_windows, count),
    )
    candidates = docs.select(F.col(id_column).alias("id"), doc_windows)
    candidates = reliable_checkpoint(
        candidates.select("id", F.explode("windows").alias("found"))
    )
    hits = _join_matching_windows(
        candidates, reliable_checkpoint(_flag_common_windows(item_windows, matching))
    )
    matched_tokens = F.col("matched_tokens")
    length = F.col("length")
    return (
        _consistent_alignments(hits)
        .select(
            "id", "item_id", "length", "changed", F.explode("tokens").alias("token")
        )
        .groupBy("id", "item_id", "length")
        .agg(
            F.size(F.collect_set("token")).alias("matched_tokens"),
            F.max("changed").alias("reparameterised"),
        )
        .filter(matching.met_by(matched_tokens, length))
        .select(
            F.col("id").alias(id_column),
            "item_id",
            "matched_tokens",
            (matched_tokens / length).alias("share"),
            "reparameterised",
        )
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each row's id, a ``contaminated`` flag and the number of matched items, ``n_items``.

    The remaining columns come from ``find_benchmark_matches`` and describe the item with the
    highest share, with ties broken by the lowest ``item_id``. They are null for clean documents.
    """
    matches = find_benchmark_matches(
        docs, benchmark, id_column=id_column, text_column=text_column, matching=matching
    )
    best_match = F.min_by(
        F.struct(*matches.columns[1:]), F.struct(-F.col("share"), "item_id")
    )
    summary = matches.groupBy(F.struct(id_column).alias("document")).agg(
        F.count("*").alias("n_items"), best_match.alias("best")
    )
    ids = docs.select(F.struct(id_column).alias("document"))
    return ids.join(summary, "document", "left").select(
        "document.*",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop rows whose own text contains a benchmark item, preserving all columns."""
    key_column = unique_column_name(docs, "document")
    keyed_docs = docs.withColumn(key_column, row_key(id_column, text_column))
    matches = find_benchmark_matches(
        keyed_docs,
        benchmark,
        id_column=key_column,
        text_column=text_column,
        matching=matching,
    )
    return keyed_docs.join(matches.select(key_column), key_column, "left_anti").drop(
        key_column
    )


def _build_hash_bitmap(item_windows: DataFrame, count: int) -> np.ndarray:
    """Build a bitmap with a bit set for each window's ``hash``.

    The data collected to the driver is bounded by the maximum bitmap size.
    """
    num_bits = min(_MAX_BITMAP_BITS, _BITS_PER_WINDOW << count.bit_length())
    bit_index = F.col("hash").bitwiseAND(num_bits - 1)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
    )
    word_indices, words = (
        item_windows.groupBy(F.shiftright(bit_index, 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
        .columns
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[word_indices.to_numpy()] = words.to_numpy()
    return bitmap.view(np.uint8)


def _covered_positions() -> Column:
    return F.sequence("start", F.col("start") + F.col("width") - 1)


def _item_struct() -> Column:
    return F.struct("item_id", "length")


def _flag_common_windows(windows: DataFrame, matching: MatchConfig) -> DataFrame:
    """Flag each item's most frequent windows as ``stock`` while they total less than a match."""
    windows = joins.join_lookup(
        windows, "hash", joins.build_lookup(windows, "hash", uses=F.count("*"))
    )
    running_count = F.count("*").over(
        Window.partitionBy("item_id", "length").orderBy(F.desc("uses"))
    )
    threshold_tokens = (
        windows.withColumn("token", F.explode(_covered_positions()))
        .groupBy("item_id", "length", "token")
        .agg(F.max("uses").alias("uses"))
        .withColumn("enough", matching.met_by(running_count, F.col("length")))
        .filter("enough")
    )
    windows = joins.join_lookup(
        windows,
        _item_struct(),
        joins.build_lookup(threshold_tokens, _item_struct(), most=F.max("uses")),
    )
    return windows.withColumn("stock", F.col("uses") > F.col("most")).drop(
        "uses", "most"
    )


def _join_matching_windows(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join each ``found`` window to the matching windows of its document's candidate items."""
    rare_hits = joins.inner_join(
        candidates, "found.hash", item_windows.filter(~F.col("stock")), "hash"
    )
    candidate_pairs = rare_hits.select("id", _item_struct().alias("item")).distinct()
    common_windows = joins.inner_join(
        candidate_pairs, "item", item_windows.filter("stock"), _item_struct()
    )
    common_windows = common_windows.withColumn("place", F.struct("id", "hash")).drop(
        "id"
    )
    common_hits = joins.inner_join(
        candidates, F.struct("id", "found.hash"), common_windows, "place"
    )
    return rare_hits.union(common_hits.select(rare_hits.columns))


def _consistent_alignments(hits: DataFrame) -> DataFrame:
    """Return consistent alignments with the item ``tokens`` covered and a slot ``changed`` flag.

    Windows that match verbatim have no slots to check and form separate alignments.
    """
    bindings = F.arrays_zip(
        F.col("slots").alias("asked"), F.col("found.slots").alias("given")
    )
    offset = F.col("found.start") - F.col("start")
    alignments = hits.groupBy(
        "id", "item_id", "length", offset, F.size("slots") > 0
    ).agg(
        F.array_distinct(F.flatten(F.collect_set(_covered_positions()))).alias(
            "tokens"
        ),
        F.array_distinct(F.flatten(F.collect_set(bindings))).alias("fillings"),
    )

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_bindings = F.filter(
        "fillings", lambda slot: slot.asked.bitwiseAND(3) == templates.NAME
    )
    is_consistent = all_distinct(F.col("fillings.asked")) & all_distinct(
        name_bindings["given"]
    )
    has_changed_slot = F.exists("fillings", lambda slot: slot.asked != slot.given)
    return alignments.filter(is_consistent).withColumn("changed", has_changed_slot)
