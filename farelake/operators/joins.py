"""Join helpers that broadcast small tables after a size check and otherwise salt hot keys."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from farelake.operators.sizes import is_small
from farelake.operators.skew import SHARD, HotKeys


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    find_hot: Callable[..., HotKeys] | None = None,
) -> DataFrame:
    """Join `df`, which may be skewed on a key or on null, to a lookup table with one row per key.

    A small lookup table is broadcast. Otherwise, hot keys are salted using the `spread_by` column.
    They are detected from `df`, unless `find_hot(*join_keys)` is provided as a cheaper alternative.
    """
    if is_small(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    hot_keys = find_hot(*join_keys) if find_hot else HotKeys.of(df, join_keys)
    if not hot_keys:
        return df.join(lookup_df, list(join_keys), how)
    return (
        hot_keys.deal(df, spread_by)
        .join(hot_keys.copy(lookup_df), [*join_keys, SHARD], how)
        .drop(SHARD)
    )


def left_join_where(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], condition: Column
) -> DataFrame:
    """Left join on shared key columns and an extra condition, without duplicating the keys."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    for key, alias in right_aliases.items():
        condition &= col(key) == col(alias)
    return left.join(right.withColumnsRenamed(right_aliases), condition, "left").drop(
        *right_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys occur in `right`, using null-safe equality."""
    return _existence_join(left, right, join_keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose keys do not occur in `right`, using null-safe equality."""
    return _existence_join(left, right, join_keys, "left_anti")


def _existence_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    right_keys_df = right.select([col(key).alias(f"_other_{key}") for key in join_keys])
    conditions = [col(key).eqNullSafe(col(f"_other_{key}")) for key in join_keys]
    return left.join(right_keys_df, reduce(and_, conditions), how)
