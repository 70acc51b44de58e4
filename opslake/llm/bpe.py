"""Byte-level byte-pair encoding (BPE) and decoding with a ranked vocabulary.

Each task pre-tokenizes a batch of texts into pieces and encodes each distinct piece once. Pieces
are bucketed by length into padded matrices. On each iteration, every row merges its leftmost
lowest-rank pair, the matrix shrinks by one column, and rows with no remaining merges are removed.
No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.kernels import (
    GOLDEN_RATIO_64,
    to_list_array,
    map_texts,
    lengths_to_offsets,
)
from opslake.llm.pieces import pretokenize

# Sentinel that marks padding in ID arrays and unmergeable pairs in rank arrays.
_NO_MERGE = np.iinfo(np.int32).max
_BUCKET_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256)
_BATCH_BYTES = 2 << 20
_MAX_IDS_PER_BATCH = 1 << 18


class MergeTable:
    """An open-addressing hash table mapping a pair of token IDs to the merged token ID."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray) -> None:
        self._bits = len(merged).bit_length() + 2
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._merged = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            is_inserted = self._keys[slots] == keys
            self._merged[slots[is_inserted]] = merged[is_inserted]
            keys = keys[~is_inserted]
            merged = merged[~is_inserted]
            slots = (slots[~is_inserted] + 1) % len(self._keys)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = keys.view(np.uint64) * np.uint64(GOLDEN_RATIO_64) >> np.uint64(
            64 - self._bits
        )
        return keys, slots.view(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rank of each pair, which is also its merged token ID."""
        keys, slots = self._hashed(left, right)
        slot_keys = self._keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys >= 0))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self._keys)
            slot_keys = self._keys[slots[collisions]]
            collisions = collisions[(slot_keys != keys[collisions]) & (slot_keys >= 0)]
        return self._merged[slots].reshape(left.shape)


class Tokenizer:
    """A BPE tokenizer that uses ranks as token IDs. The vocabulary must include all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = dict(ranks)
        self._tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._pairs = MergeTable(*np.array(merges, np.int32).reshape(-1, 3).T)

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a rank file with one base64 token and its rank per line. Runs on the driver only."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as a list of token IDs."""
        pieces, text_offsets = pretokenize(texts)
        piece_dict = pieces.dictionary_encode()
        encoded = self._encode_pieces(piece_dict.dictionary).take(piece_dict.indices)
        return to_list_array(encoded.offsets.to_numpy()[text_offsets], encoded.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each ID list to bytes, or null if it is null or contains a null or unknown ID."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(offsets, tokens), b""), None
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Write each piece's token IDs at its byte offset, then compact the buffer."""
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = lengths_to_offsets(lengths)
        data = np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
        ids = np.full(len(data), _NO_MERGE, np.int32)

        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        ids[offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        buckets = np.where(vocab_ids >= 0, -1, np.searchsorted(_BUCKET_WIDTHS, lengths))
        for bucket, width in enumerate(_BUCKET_WIDTHS):
            piece_indices = np.flatnonzero(buckets == bucket)
            columns = np.arange(width + 1)
            byte_mask = columns < lengths[piece_indices, None]
            positions = (offsets[piece_indices, None] + columns)[byte_mask]
            matrix = np.full(byte_mask.shape, _NO_MERGE, np.int32)
            matrix[byte_mask] = self._byte_ids[data[positions]]
            ids[positions] = self._merge_rows(matrix)[byte_mask]
        for piece_index in np.flatnonzero(buckets == len(_BUCKET_WIDTHS)):
            merged = self._merge_long(pieces[piece_index].as_py())
            ids[offsets[piece_index] : offsets[piece_index] + len(merged)] = merged

        token_mask = ids != _NO_MERGE
        return to_list_array(lengths_to_offsets(token_mask)[offsets], ids[token_mask])

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Apply merges to every row until none remain.

        The last column is padding and, because index -1 wraps around, guards both ends of a row.
        """
        result = np.full_like(ids, _NO_MERGE)
        ranks = self._pairs.ranks(ids, np.roll(ids, -1, axis=1))
        source_rows = np.arange(len(ids))
        while len(ids):
            width = ids.shape[1]
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), merge_pos]
            can_merge = merged != _NO_MERGE
            result[source_rows[~can_merge], :width] = ids[~can_merge]

            keep_mask = can_merge[:, None] & (
                np.arange(width) != merge_pos[:, None] + 1
            )
            source_rows, merge_pos, merged = (
                source_rows[can_merge],
                merge_pos[can_merge],
                merged[can_merge],
            )
            ids, ranks = (
                matrix[keep_mask].reshape(len(merge_pos), width - 1)
                for matrix in (ids, ranks)
            )
            rows = np.arange(len(merge_pos))
            ids[rows, merge_pos] = merged
            ranks[rows, merge_pos] = self._pairs.ranks(merged, ids[rows, merge_pos + 1])
            ranks[rows, merge_pos - 1] = self._pairs.ranks(
                ids[rows, merge_pos - 1], merged
            )
        return result

    def _merge_long(self, piece: bytes) -> list[int]:
        """Apply merges with a min-heap, avoiding the matrix's quadratic cost on long pieces."""
        size = len(piece)
        # token_ends maps a token's start offset to its end offset (0 if no token starts there);
        # token_starts maps an end offset back to the start offset.
        token_ends = array("i", range(1, size + 2))
        token_starts = array("i", range(-1, size))
        heap: list[int] = []

        def get_heap_key(start: int) -> int | None:
            """Encode the pair at ``start`` as an integer that sorts by rank, then position."""
            if not 0 < token_ends[start] < size:
                return None
            rank = self._ranks.get(piece[start : token_ends[token_ends[start]]])
            return None if rank is None else rank * size + start

        def push_pairs(*starts: int) -> None:
            for heap_key in map(get_heap_key, starts):
                if heap_key is not None:
                    heapq.heappush(heap, heap_key)

        push_pairs(*range(size))
        while heap:
            heap_key = heapq.heappop(heap)
            if heap_key == get_heap_key(start := heap_key % size):
                right_start = token_ends[start]
                token_ends[start], token_ends[right_start] = token_ends[right_start], 0
                token_starts[token_ends[start]] = start
                push_pairs(token_starts[start], start)
        return [
            self._ranks[piece[pos : token_ends[pos]]]
            for pos in range(size)
            if token_ends[pos]
        ]


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding each full text, without special tokens.

    Null or empty text produces no tokens. Invalid UTF-8 is read as the replacement character.
    Rows are encoded independently, so other columns, row order and duplicates have no effect.
    """
    ids = map_texts(F.col(text_column), tokenizer.encode, "array<int>", _BATCH_BYTES)
    return docs.withColumn("token_ids", ids)


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs into a binary ``decoded`` column.

    An empty list decodes to empty bytes. A null list, or one with a null or unknown ID, gives null.
    """

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        end_offsets = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        batch_bounds = [
            0,
            *np.flatnonzero(np.diff(end_offsets // _MAX_IDS_PER_BATCH)) + 1,
            len(ids),
        ]
        return pa.concat_arrays(
            [tokenizer.decode(ids[start:end]) for start, end in pairwise(batch_bounds)]
        )

    return df.withColumn("decoded", decode_udf(ids_column))
