"""Exact set membership without a join, using a Bloom filter cascade (Larisch et al., 2017).

The first level contains the member keys. The second contains the first level's false positives
from the universe, the third contains the members that pass the second, and so on until no false
positives remain. A key is a member if it passes an odd number of consecutive levels. The result is
exact for every key in the universe. The cascade needs a few bytes per member and grows only
logarithmically with the universe size. Building and probing use only built-in Spark functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.session import reliable_checkpoint

MAX_BYTES = 16 << 20

_MIN_BITS = 256


class CascadeTooLarge(Exception):
    """Raised when the cascade exceeds the size limit for sending it to every task."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter with a ``bitmap`` of ``size`` bits and ``probes`` hash functions."""

    number: int
    size: int
    probes: int
    bitmap: bytes = b""

    @classmethod
    def sized(cls, level_index: int, num_keys: int, error_rate: float) -> BloomFilter:
        """Create an empty filter sized for ``num_keys`` keys at the given false positive rate."""
        num_hashes = max(1, math.ceil(-math.log2(error_rate)))
        num_bits = max(
            _MIN_BITS, 64 * math.ceil(num_keys * num_hashes / math.log(2) / 64)
        )
        return cls(level_index, num_bits, num_hashes)

    def filled(self, keys_df: DataFrame) -> BloomFilter:
        """Return a new filter populated from the ``key`` column.

        Bits are aggregated into 64-bit words on the executors before being collected.
        """
        bit_mask = F.shiftleft(F.lit(1).cast("bigint"), 63)
        bit_mask = F.call_function(
            "shiftrightunsigned", bit_mask, (F.col("place") % 64).cast("int")
        )
        words_df = (
            keys_df.select(F.explode(self._each_probe()).alias("probe"), "key")
            .select(self._place(F.col("key"), F.col("probe")).alias("place"))
            .groupBy(F.shiftright("place", 6))
            .agg(F.bit_or(bit_mask))
        )
        bitmap = bytearray(self.size // 8)
        for index, word in words_df.collect():
            bitmap[8 * index : 8 * index + 8] = word.to_bytes(8, "big", signed=True)
        return BloomFilter(self.number, self.size, self.probes, bytes(bitmap))

    def passes(self, key: Column) -> Column:
        """Check whether the filter might contain the key, i.e. all of its bits are set."""

        def is_bit_set(probe: Column) -> Column:
            bit_index = self._place(key, probe)
            byte = F.substring(
                F.lit(self.bitmap), (F.shiftright(bit_index, 3) + 1).cast("int"), 1
            )
            byte_value = F.conv(F.hex(byte), 16, 10).cast("int")
            return F.getbit(byte_value, (7 - bit_index % 8).cast("int")) == 1

        return F.forall(self._each_probe(), is_bit_set)

    def _each_probe(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.probes))

    def _place(self, key: Column, probe: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.number), probe, key), F.lit(self.size))


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of Bloom filters. The first of the ``levels`` contains all member keys."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        *,
        first_error_rate: float | None = None,
        max_bytes: int = MAX_BYTES,
    ) -> BloomCascade:
        """Build a cascade encoding which ``key`` values in the universe are members.

        Null keys are ignored. By default the first level yields about as many false positives as
        there are members, so later levels do not grow with the universe. The size limit is checked
        before each level is populated.
        """
        members_df = reliable_checkpoint(members_df.select("key").dropna().distinct())
        universe_df = universe_df.select("key").dropna()
        counts = {True: members_df.count()}
        error_rate = first_error_rate or min(
            0.5, max(counts[True], 1) / max(universe_df.count(), 1)
        )
        keys_df = members_df.withColumn("listed", F.lit(True)).union(
            universe_df.select("key", F.lit(False))
        )

        levels: list[BloomFilter] = []
        while counts.get(is_member_level := len(levels) % 2 == 0):
            level = BloomFilter.sized(len(levels), counts[is_member_level], error_rate)
            if sum(bloom.size for bloom in (*levels, level)) > 8 * max_bytes:
                raise CascadeTooLarge(f"the list doesn't fit {max_bytes} bytes")
            levels.append(
                level.filled(keys_df.filter(F.col("listed") == is_member_level))
            )
            matched_df = keys_df.filter(levels[-1].passes(F.col("key")))
            keys_df = reliable_checkpoint(
                matched_df.groupBy("key").agg(F.max("listed").alias("listed"))
            )
            counts = dict(keys_df.groupBy("listed").count().collect())
            error_rate = 1 / 16
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Check whether the key is a member. Keys outside the universe may be false positives."""
        is_member = F.when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.passes(key), level.number % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)
