"""Hot key detection and salting to mitigate data skew."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, pmod, sequence, when, xxhash64

from farelake.operators.frequent import find_frequent_items
from farelake.session import get_shuffle_partitions

SHARD = "_shard"

_SHARDS_PER_TASK = 4
# The highest sketch resolution Spark supports. At 100 TB, a rarer key has at most 1 GB of input.
_HOT_KEY_MAX_ONE_IN = 100_000
# xxhash64 skips nulls, so a null key hashes to the seed.
_NULL_HASH = 42


@dataclass(frozen=True)
class HotKeys:
    """Shard counts for the hot values of `keys`, indexed by key hash. Falsy if there are none.

    Hot keys only affect how work is distributed: results are the same whichever keys are listed.
    """

    keys: Sequence[str]
    shards: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect hot keys in a single pass using a frequent-items sketch."""
        total_shards = _SHARDS_PER_TASK * get_shuffle_partitions(df.sparkSession)
        frequent_df = find_frequent_items(
            df, xxhash64(*keys), min(total_shards, _HOT_KEY_MAX_ONE_IN)
        )
        frequencies = frequent_df.collect()
        return cls(
            keys,
            {
                row.item: total_shards * row.estimate // row.total + 1
                for row in frequencies
            },
        )

    def __bool__(self) -> bool:
        return bool(self.shards)

    def without_null(self) -> "HotKeys":
        """Return a copy without the null key, for operations that exclude null-keyed rows."""
        non_null_shards = {
            key_hash: n for key_hash, n in self.shards.items() if key_hash != _NULL_HASH
        }
        return HotKeys(self.keys, non_null_shards)

    def is_hot(self) -> Column:
        hash_literals = ", ".join(f"{key_hash}L" for key_hash in self.shards)
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({hash_literals})"
            if self
            else "false"
        )

    def deal(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Salt each row with a `SHARD`, hashed rather than random so retries are deterministic."""
        return df.withColumn(SHARD, pmod(xxhash64(salt_by), self._count()).cast("int"))

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each row to every `SHARD` of its key. Key types must match the salted side."""
        return df.withColumn(SHARD, explode(sequence(lit(0), self._count() - 1)))

    def copy_for_shuffle(self, df: DataFrame) -> DataFrame:
        """Replicate rows like `copy`, with a sort-merge join hint.

        The hint prevents a broadcast, since Spark's size estimate ignores the replicated rows.
        """
        return self.copy(df).hint("merge")

    def _count(self) -> Column:
        if not self:
            return lit(1)
        shard_counts = expr(
            f"map({', '.join(f'{key_hash}L, {n}' for key_hash, n in self.shards.items())})"
        )
        return when(self.is_hot(), shard_counts[xxhash64(*self.keys)]).otherwise(1)
