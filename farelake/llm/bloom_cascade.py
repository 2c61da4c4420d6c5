"""Exact set membership as a column expression, for keys from a known universe.

The first Bloom filter encodes the member keys. The second encodes the first filter's false
positives in the universe, the third encodes the members that match the second, and so on until no
false positives remain (Larisch et al., 2017). A key is a member if it passes an odd number of
levels.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    conv,
    explode,
    forall,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from farelake.storage.scratch import passing_results

# Each hash function halves a level's false positive rate. Six per level keep the cascade short.
_NUM_HASHES = 6
MAX_LEVEL_BYTES = 32 << 20
_MIN_LEVEL_BYTES = 8
# Size in bits of the bitmaps built by Spark's `bitmap_construct_agg`.
_PARTITION_BITS = 32_768


class FilterTooLargeError(ValueError):
    """Raised when a Bloom filter, which every executor must hold, would exceed the size limit."""


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that sets `hashes` bits per key, stored least significant bit first."""

    seed: int
    hashes: int
    bitmap: bytearray

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, seed: int, hashes: int, max_bytes: int
    ) -> "BloomFilter":
        """Build a filter from `num_keys` distinct values of `key`, collecting only the bitmap."""
        num_bytes = max(
            _MIN_LEVEL_BYTES, math.ceil(num_keys * hashes / math.log(2) / 8)
        )
        if num_bytes > max_bytes:
            raise FilterTooLargeError(
                f"{num_keys} keys need {num_bytes} bytes; the limit is {max_bytes}"
            )
        bloom_filter = cls(seed, hashes, bytearray(num_bytes))
        bits = keys.select(explode(array(*bloom_filter._bits(col("key")))).alias("bit"))
        bit_offset = col("bit") % _PARTITION_BITS
        chunks = bits.groupBy(col("bit") - bit_offset).agg(
            bitmap_construct_agg(bit_offset)
        )
        for first_bit, chunk in chunks.collect():
            start = first_bit // 8
            bloom_filter.bitmap[start : start + len(chunk)] = chunk[: num_bytes - start]
        return bloom_filter

    def passes(self, key: Column) -> Column:
        bitmap = lit(self.bitmap)

        def is_set(bit: Column) -> Column:
            byte = substring(bitmap, (shiftright(bit, 3) + 1).cast("int"), 1)
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        return forall(array(*self._bits(key)), is_set)

    def _bits(self, key: Column) -> list[Column]:
        digests = (xxhash64(lit(self.seed), lit(i), key) for i in range(self.hashes))
        return [pmod(digest, lit(8 * len(self.bitmap))) for digest in digests]


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members: DataFrame,
        universe: DataFrame,
        universe_size: int,
        max_level_bytes: int = MAX_LEVEL_BYTES,
    ) -> "BloomCascade":
        """Build a cascade separating the `key` values in `members` from the rest of the universe.

        The universe is scanned once. Duplicate keys are allowed, and null is never a member.
        `universe_size` may be an estimate: it sets the first level's false positive rate so that
        the cascade's size scales with the member set rather than the universe. Every executor must
        hold each level, so a level larger than `max_level_bytes` raises `FilterTooLargeError`.
        """
        key = col("key")
        with passing_results(members.sparkSession) as materialize:
            encoded_keys = materialize(members.select(key).dropna().distinct())
            if not (num_keys := encoded_keys.count()):
                return cls(())
            hashes = max(
                _NUM_HASHES, math.ceil(math.log2(max(universe_size, 1) / num_keys))
            )
            levels = [
                BloomFilter.of(encoded_keys, num_keys, 0, hashes, max_level_bytes)
            ]
            false_positives = materialize(
                universe.filter(key.isNotNull() & levels[0].passes(key))
                .select(key, lit(False).alias("listed"))
                .union(encoded_keys.select(key, lit(True)))
                .groupBy(key)
                .agg(F.max("listed").alias("listed"))
                .filter(~col("listed"))
            )
            # False positives can only come from the previous level's keys, so the sets shrink fast.
            while num_keys := false_positives.count():
                level = BloomFilter.of(
                    false_positives, num_keys, len(levels), _NUM_HASHES, max_level_bytes
                )
                levels.append(level)
                encoded_keys, false_positives = false_positives, materialize(
                    encoded_keys.filter(level.passes(key))
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. Keys outside the universe may be false positives."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return key.isNotNull() & is_member
