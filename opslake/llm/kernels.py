"""Helpers for running NumPy kernels over a text column in bounded batches.

A task's memory use scales with the batch size, or with the longest text if that is larger, because
a text is never split across batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES = 1 << 20
BATCH_ROWS = 4096

# 2**64 divided by the golden ratio: the standard odd multiplier for integer hashing.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def iter_text_batches(
    texts: pa.Array | pa.ChunkedArray,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Iterator[list[bytes]]:
    """Yield the texts in order as UTF-8 batches within both limits. Nulls are treated as empty."""
    batch: list[bytes] = []
    batch_bytes = 0
    for value in texts.cast(pa.large_binary()):
        text = value.as_py() or b""
        if batch and (batch_bytes + len(text) > max_bytes or len(batch) == max_rows):
            yield batch
            batch, batch_bytes = [], 0
        batch.append(text)
        batch_bytes += len(text)
    if batch:
        yield batch


def map_texts(
    text: Column,
    kernel: Callable[[list[bytes]], pa.Array],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
    max_rows: int = BATCH_ROWS,
) -> Column:
    """Apply ``kernel``, a pure function from a batch of texts to one value each, as a UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_kernel(texts: pa.Array) -> pa.Array:
        chunks = [
            kernel(batch).cast(arrow_type)
            for batch in iter_text_batches(texts, max_bytes, max_rows)
        ]
        values = pa.chunked_array(chunks, arrow_type).combine_chunks()
        # Workers outlive their tasks, so release memory that Arrow would withhold from other workers.
        chunks.clear()
        pa.default_memory_pool().release_unused()
        return values

    # Marked nondeterministic only to stop the optimiser re-evaluating the UDF for each reference.
    return F.arrow_udf(apply_kernel, return_type).asNondeterministic()(
        text.cast("string")
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting the values at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each wrapped in newlines, and the per-text offsets."""
    padded = [f"\n{text.decode(errors='replace')}\n" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points.astype(np.intp), lengths_to_offsets(
        [len(text) for text in padded]
    )


def map_code_points(
    code_points: np.ndarray, *functions: Callable[[str], int]
) -> list[np.ndarray]:
    """Map each function over the code points, calling it once per distinct character."""
    distinct = np.flatnonzero(np.bincount(code_points))
    lookup = np.zeros(distinct[-1] + 1, np.uint32)
    results = []
    for function in functions:
        lookup[distinct] = [function(chr(code_point)) for code_point in distinct]
        results.append(lookup.take(code_points))
    return results


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift in (32, 29, 32):
        values *= np.uint64(GOLDEN_RATIO_64)
        values ^= values >> np.uint64(shift)
    return values


def hash_segments(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each segment delimited by ``starts``, ignoring trailing zeros."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(symbols))
    positions = np.arange(starts[0], len(symbols)) - np.repeat(starts, lengths)
    multipliers = mix64(np.arange(1, lengths.max() + 1))
    terms = multipliers.take(positions) * symbols[starts[0] :]
    return mix64(np.add.reduceat(terms, starts - starts[0]))
