"""Dictionary encoding: assign each distinct key in a task a stable, zero-based index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from opslake.llm.kernels import GOLDEN_RATIO_64


class BytesKeyIndexer:
    """Indexes byte strings. Each call rehashes all known ``keys``, so batches are large."""

    kind = "binary"
    slice_bytes = 8 << 20

    def __init__(self) -> None:
        self.keys = pa.array([], pa.binary())

    def numbers(self, keys: pa.Array) -> np.ndarray:
        """Return the index of each key, assigning new indices to unseen keys."""
        encoded = pa.concat_arrays([self.keys, keys]).dictionary_encode()
        num_existing, self.keys = len(self.keys), encoded.dictionary
        # Otherwise Arrow retains the hash table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return encoded.indices.to_numpy()[num_existing:]


class IntegerKeyIndexer:
    """Indexes non-negative integers using a hash table with batched linear probing."""

    kind = "bigint"
    slice_bytes = 1 << 17

    def __init__(self) -> None:
        self._count = 0
        self._make_room(16)

    @property
    def keys(self) -> np.ndarray:
        """The distinct keys in index order."""
        return self._keys[: self._count]

    def numbers(self, keys: np.ndarray | pa.Array) -> np.ndarray:
        """Return the index of each key, assigning new indices to unseen keys."""
        keys = np.asarray(keys)
        offsets = range(0, len(keys) + 1, self.slice_bytes)
        return np.concatenate(
            [self._numbers(keys[i : i + self.slice_bytes]) for i in offsets]
        )

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        if 2 * (self._count + len(keys)) > len(self._table):
            existing_keys = self.keys
            self._make_room((self._count + len(keys)).bit_length() + 1)
            self._enter(existing_keys)
        slots = self._home(keys)
        indices = self._table.take(slots)
        pending = np.flatnonzero(self._keys.take(indices) != keys)
        keys, slots = keys[pending], slots[pending]
        while len(pending):
            # When several keys probe the same empty slot, the one whose write persists claims it.
            empty = np.flatnonzero(self._table[slots] < 0)
            self._table[slots[empty]] = empty
            inserted = empty[self._table[slots[empty]] == empty]
            self._table[slots[inserted]] = np.arange(
                self._count, self._count + len(inserted)
            )
            self._keys[self._count : self._count + len(inserted)] = keys[inserted]
            self._count += len(inserted)

            indices[pending] = self._table[slots]
            collided = self._keys[indices[pending]] != keys
            pending = pending[collided]
            keys = keys[collided]
            slots = self._next(slots[collided])
        return indices

    def _make_room(self, bits: int) -> None:
        # Empty slots hold -1, which indexes the last key: a -1 sentinel that matches no valid key.
        self._bits = bits
        self._table = np.full(1 << bits, -1, np.int32)
        self._keys = np.full((1 << bits) // 2 + 1, -1, np.int64)

    def _enter(self, keys: np.ndarray) -> None:
        """Insert distinct keys into the empty table, assigning indices in input order."""
        self._keys[: len(keys)] = keys
        indices = np.arange(len(keys))
        slots = self._home(keys)
        while len(indices):
            is_empty = self._table[slots] < 0
            self._table[slots[is_empty]] = indices[is_empty]
            collided = self._table[slots] != indices
            indices = indices[collided]
            slots = self._next(slots[collided])

    def _home(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * np.uint64(GOLDEN_RATIO_64)
        slots >>= np.uint64(64 - self._bits)
        return slots.view(np.int64)

    def _next(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._table) - 1)
