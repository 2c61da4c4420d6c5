"""Skew-resistant window calculations over the ordered rows of each key.

A plain window partitioned by key sends all rows of a hot key to one task. Here hot keys are split
into chunks at quantiles of the full sort key, including tiebreakers, so repeated timestamps do not
cause skew. Chunks are processed in parallel, and a second pass combines only their boundary rows to
propagate values between them.
If there are no hot keys, the second pass is skipped, leaving a plain window.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from farelake.operators.skew import HotKeys
from farelake.session import get_shuffle_partitions
from farelake.storage.scratch import materialize

_CHUNK_COLUMN = "_chunk"
_STAYS_IN_COLUMN = "_stays_in"
_SAMPLES_PER_CHUNK = 16


@dataclass(frozen=True)
class Ordering:
    """A total order over each key's rows, with a chunk ID that is non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[str]
    chunk: Column
    hot: HotKeys

    @classmethod
    def of(cls, df: DataFrame, hot_keys: HotKeys, *order_by: str) -> "Ordering":
        """Build an ascending, nulls-first ordering. Scans `df` only if there are hot keys."""
        chunk = (
            _quantile_bucket(df.filter(hot_keys.is_hot()), [*hot_keys.keys, *order_by])
            if hot_keys
            else lit(0)
        )
        return cls(hot_keys.keys, order_by, chunk, hot_keys)

    def chunked(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _CHUNK_COLUMN, when(self.hot.is_hot(), self.chunk).otherwise(0)
        )

    def within_chunk(self) -> WindowSpec:
        """Return a window partitioned by key and chunk, for the output of `chunked`."""
        return Window.partitionBy(*self.keys, _CHUNK_COLUMN).orderBy(*self.order)

    def with_edges(self, df: DataFrame, is_boundary: Column) -> DataFrame:
        return df.withColumn(_STAYS_IN_COLUMN, when(~is_boundary, col(_CHUNK_COLUMN)))

    def across_chunks(self) -> WindowSpec:
        """Return a window that groups each key's boundary rows, as marked by `with_edges`.

        All other rows remain partitioned by chunk.
        """
        return Window.partitionBy(*self.keys, _STAYS_IN_COLUMN).orderBy(*self.order)


@dataclass(frozen=True)
class Fold:
    """An aggregate of a value, with a `join` that merges earlier and later partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]

    @classmethod
    def maximum(cls, value: Column) -> "Fold":
        return cls(value, F.max, greatest)

    @classmethod
    def minimum(cls, value: Column) -> "Fold":
        return cls(value, F.min, least)

    @classmethod
    def last_known(cls, value: Column) -> "Fold":
        return cls(
            value,
            lambda values: last(values, ignorenulls=True),
            lambda earlier, later: coalesce(later, earlier),
        )


def with_lag(
    df: DataFrame, ordering: Ordering, values: Mapping[str, Column]
) -> DataFrame:
    """Add each named value lagged by one row within its key, or null for the key's first row."""
    chunk_window = ordering.within_chunk()
    lag_cols = {name: lag(value).over(chunk_window) for name, value in values.items()}
    result_df = ordering.chunked(df).withColumns(
        lag_cols | _boundary_flags(chunk_window)
    )
    if ordering.hot:
        boundary_window = ordering.across_chunks()
        is_first = col("_first")
        corrected_cols = {
            name: when(is_first, lag(value).over(boundary_window)).otherwise(col(name))
            for name, value in values.items()
        }
        result_df = ordering.with_edges(result_df, is_first | col("_last")).withColumns(
            corrected_cols
        )
    return result_df.select(*df.columns, *values)


def with_preceding_aggregate(
    df: DataFrame, ordering: Ordering, output_col: str, fold: Fold
) -> DataFrame:
    """Add an aggregate over all preceding rows of the key, or null for the key's first row."""
    chunk_window = ordering.within_chunk()
    preceding_agg = fold.aggregate(fold.value).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = ordering.chunked(df).withColumns(
        {output_col: preceding_agg, **_boundary_flags(chunk_window)}
    )
    if ordering.hot:
        is_last = col("_last")
        chunk_agg = when(is_last, fold.join(col(output_col), fold.value))
        prior_chunks_window = ordering.across_chunks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        full_chunk_window = chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        prior_chunks_agg = last("_carry", ignorenulls=True).over(full_chunk_window)
        result_df = (
            ordering.with_edges(result_df, is_last)
            .withColumn("_carry", fold.aggregate(chunk_agg).over(prior_chunks_window))
            .withColumn(output_col, fold.join(prior_chunks_agg, col(output_col)))
        )
    return result_df.select(*df.columns, output_col)


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    hot_keys: HotKeys,
    time_col: str,
    valid_from_col: str,
    output_col: str,
) -> DataFrame:
    """Add the key's latest history row with `valid_from_col <= time_col` as struct `output_col`.

    The inputs are unioned in time order and the history is forward-filled. The cost scales with the
    sum of their sizes, whereas a range join on a key with a long history scales with their product.
    """
    [key] = hot_keys.keys
    valid_history_df = history_df.dropna(subset=[key, valid_from_col])
    entries_df = valid_history_df.select(
        key, col(valid_from_col).alias(time_col), struct("*").alias("_entry")
    )
    # A row with a null timestamp sorts before all history entries, so it matches none.
    probes_df = df.withColumns({"_is_probe": lit(True), "_tie": xxhash64(*df.columns)})
    timeline_df = probes_df.unionByName(entries_df, allowMissingColumns=True)
    if hot_keys:
        timeline_df = materialize(timeline_df)
    ordering = Ordering.of(timeline_df, hot_keys, time_col, "_is_probe", "_tie")
    joined_df = with_preceding_aggregate(
        timeline_df, ordering, output_col, Fold.last_known(col("_entry"))
    )
    return joined_df.filter("_is_probe").select(*df.columns, output_col)


def _boundary_flags(chunk_window: WindowSpec) -> dict[str, Column]:
    return {
        "_first": lag(lit(1)).over(chunk_window).isNull(),
        "_last": lead(lit(1)).over(chunk_window).isNull(),
    }


def _quantile_bucket(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return each row's bucket index, found by binary search over sampled quantile boundaries."""
    levels = (4 * get_shuffle_partitions(df.sparkSession)).bit_length()
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    sort_key = struct(
        *(unix_micros(c).alias(c) if c in timestamp_cols else col(c) for c in columns)
    )
    sample_df = df.select(sort_key.alias("place")).orderBy(xxhash64("place"))
    sorted_sample_df = sample_df.limit(_SAMPLES_PER_CHUNK << levels).select(
        sort_array(collect_list("place")).alias("places")
    )

    def get_quantile(index: Column) -> Column:
        return get("places", (index / 2**levels * size("places")).cast("int"))

    quantiles = transform(sequence(lit(1), lit(2**levels - 1)), get_quantile)
    bounds_json = sorted_sample_df.select(to_json(quantiles)).first()[0]
    bounds = from_json(lit(bounds_json), sorted_sample_df.schema["places"].dataType)

    def advance_search(bucket: Column, step: Column) -> Column:
        return bucket + when(sort_key >= bounds[bucket + step - 1], step).otherwise(0)

    steps = lit([2**level for level in reversed(range(levels))])
    return F.aggregate(steps, lit(0), advance_search)
