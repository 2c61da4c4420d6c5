"""Overlaps and concurrency of half-open time intervals [start, end)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    stack,
    struct,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from farelake.functions.time import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    time_bucket,
)
from farelake.operators.skew import SHARD, HotKeys
from farelake.storage.scratch import materialize

_MIN_CELL_SECONDS = 15 * SECONDS_PER_MINUTE
_CELL_GROWTH_FACTOR = 64
_CHUNK_SECONDS = 15 * SECONDS_PER_MINUTE


def find_overlapping_pairs(
    df: DataFrame, key: str, row_id: str, start: str, end: str
) -> DataFrame:
    """Return each pair of overlapping intervals per key once, as the key, `earlier` and `later`.

    Two intervals overlap if and only if the later one starts inside the earlier one, so start times
    are joined to the time grid cells that intervals cover. Each interval uses the finest grid on
    which it covers at most a few dozen cells. It is thus only compared with nearby start times, and
    an interval lasting decades needs no more cells than one lasting hours.
    """
    cells_needed = micros_between(start, end) / (_MIN_CELL_SECONDS * MICROS_PER_SECOND)
    grid_level = greatest(floor(log(float(_CELL_GROWTH_FACTOR), cells_needed)), lit(0))
    cell_width = (_MIN_CELL_SECONDS * F.pow(_CELL_GROWTH_FACTOR, grid_level)).cast(
        "bigint"
    )
    intervals_df = materialize(df.withColumn("_width", cell_width))
    distinct_widths = [
        width for (width,) in intervals_df.select("_width").distinct().collect()
    ]

    def get_cell(time_column: str) -> Column:
        return floor(unix_seconds(time_column) / col("_width"))

    row_struct = struct(*df.columns)
    cells_df = intervals_df.withColumn(
        "_cell", explode(sequence(get_cell(start), get_cell(end)))
    )
    starts_df = intervals_df.withColumn(
        "_width", explode(lit(distinct_widths).cast("array<bigint>"))
    )
    starts_df = starts_df.withColumn("_cell", get_cell(start))
    join_keys = [key, "_width", "_cell"]
    hot_keys = HotKeys.of(starts_df, join_keys)
    salted_df = hot_keys.deal(starts_df, row_id).select(
        *join_keys, SHARD, row_struct.alias("later")
    )
    replicated_df = hot_keys.copy_for_shuffle(
        cells_df.select(*join_keys, row_struct.alias("earlier"))
    )
    pairs_df = salted_df.join(replicated_df, [*join_keys, SHARD])
    earlier, later = col("earlier"), col("later")
    is_ordered = (earlier[start] < later[start]) | (
        (earlier[start] == later[start]) & (earlier[row_id] < later[row_id])
    )
    return pairs_df.filter(is_ordered & (later[start] < earlier[end])).select(
        key, earlier, later
    )


def compute_daily_peaks(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Return the `intervals` count, `peak` concurrency and `peak_at` per key and active UTC `day`.

    Runs a sweep line over start (+1) and end (-1) events within short time chunks in parallel;
    only one summary row per chunk is then sorted within each key.
    """
    events = stack(lit(2), start, lit(1), end, lit(-1)).alias("at", "step")
    deltas_df = (
        df.select(key, events)
        .groupBy(key, "at")
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("starts"))
        .withColumns(
            {
                "chunk": time_bucket("at", _CHUNK_SECONDS),
                "day": time_bucket("at", SECONDS_PER_DAY),
            }
        )
    )
    is_midnight = unix_micros("at") == col("day") * (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    chunks_df = (
        deltas_df.withColumn(
            "level", F.sum("net").over(Window.partitionBy(key, "chunk").orderBy("at"))
        )
        .groupBy(key, "chunk", "day")
        .agg(
            F.sum("net").alias("net"),
            F.sum(when(is_midnight, col("net")).otherwise(0)).alias("net_at_midnight"),
            F.sum(when(is_midnight, 0).otherwise(col("starts"))).alias("later_starts"),
            F.min(_peak_sort_key(col("level"), col("at"))).alias("best"),
        )
    )
    closing_concurrency = F.sum("net").over(Window.partitionBy(key).orderBy("chunk"))
    chunk_peak = _peak_sort_key(col("opening") - col("best.depth"), col("best.at"))
    daily_df = (
        chunks_df.withColumn("opening", closing_concurrency - col("net"))
        .groupBy(key, "day")
        .agg(
            (min_by("opening", "chunk") + F.sum("net_at_midnight")).alias(
                "at_midnight"
            ),
            max_by(col("opening") + col("net"), "chunk").alias("closing"),
            F.sum("later_starts").alias("later_starts"),
            F.min(chunk_peak).alias("best"),
        )
    )
    return _fill_missing_days(daily_df, key).filter("intervals > 0")


def _peak_sort_key(concurrency: Column, timestamp: Column) -> Column:
    """Build a sort key that orders by highest concurrency, then earliest timestamp."""
    return struct((-concurrency).alias("depth"), timestamp.alias("at"))


def _fill_missing_days(daily_df: DataFrame, key: str) -> DataFrame:
    """Compute final daily metrics, adding days with active intervals but no start or end events."""
    gap_days = lead("day").over(Window.partitionBy(key).orderBy("day")) - col("day") - 1
    filled_df = daily_df.withColumn(
        "quiet", when(col("closing") > 0, gap_days).otherwise(0)
    )
    filled_df = filled_df.withColumn("ahead", explode(sequence(lit(0), col("quiet"))))
    has_events = col("ahead") == 0
    day = col("day") + col("ahead")
    midnight_concurrency = when(has_events, col("at_midnight")).otherwise(
        col("closing")
    )
    peak = least(
        _peak_sort_key(midnight_concurrency, timestamp_seconds(day * SECONDS_PER_DAY)),
        when(has_events, col("best")),
    )
    return filled_df.select(
        key,
        date_from_unix_date(day.cast("int")).alias("day"),
        (
            midnight_concurrency + when(has_events, col("later_starts")).otherwise(0)
        ).alias("intervals"),
        (-peak["depth"]).alias("peak"),
        peak["at"].alias("peak_at"),
    )
