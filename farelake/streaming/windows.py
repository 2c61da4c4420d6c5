"""Streaming demand and surge metrics per city, windowed by booking time."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    transform,
    unix_micros,
    when,
    window,
)

from farelake.functions.bands import first_match
from farelake.functions.numbers import aggregate_columns, safe_divide
from farelake.functions.time import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
    add_seconds,
    time_bucket,
    utc_date,
)
from farelake.quality.rules import is_valid
from farelake.storage.parquet import stream_files
from farelake.storage.scratch import cached
from farelake.streaming.intake import is_live_demand, decode_snapshots
from farelake.streaming.state import (
    StatefulStreamingJob,
    merge_increments,
    append_deduplicated,
)

HIGH_SURGE = 2.0

_CITY_WINDOW_KEYS = ["window_start", "window_end", "pickup_city_id"]
_SURGE_QUOTE_COLUMNS = (
    "ride_id",
    "booking_timestamp",
    "pickup_city_id",
    "surge_multiplier",
)


def _with_time_windows(
    df: DataFrame, window_duration: str, slide_duration: str | None = None
) -> DataFrame:
    """Add window_start, window_end and `day` (UTC start date), with one row per matching window."""
    return df.withColumn(
        "window", window("booking_timestamp", window_duration, slide_duration)
    ).withColumns(
        {
            "window_start": col("window.start"),
            "window_end": col("window.end"),
            "day": utc_date("window.start"),
        }
    )


class CityDemand(StatefulStreamingJob):
    """Count messages and distinct rides per city in 15-minute tumbling windows."""

    def update(self, messages_df: DataFrame) -> None:
        snapshots_df = decode_snapshots(
            messages_df, "booking_timestamp", "pickup_city_id"
        )
        self.flows.apply(
            "city_demand", snapshots_df, self._count, keep=is_live_demand()
        )

    def read(self) -> DataFrame:
        return self.table("city_demand", "day").read().drop("day")

    def _count(self, load_id: str, snapshots_df: DataFrame) -> None:
        rides_log = self.log("counted_rides", "day")
        bookings_df = _with_time_windows(snapshots_df, "15 minutes").select(
            "day", *_CITY_WINDOW_KEYS, "ride_id"
        )
        message_counts_df = bookings_df.groupBy(bookings_df.columns).agg(
            count("*").alias("messages")
        )
        with cached(message_counts_df):
            append_deduplicated(
                rides_log,
                load_id,
                message_counts_df.drop("messages"),
                [*_CITY_WINDOW_KEYS, "ride_id"],
            )
            new_rides_df = rides_log.read_load(load_id).withColumn("rides", lit(1))
            merge_increments(
                self.table("city_demand", "day"),
                load_id,
                new_rides_df.unionByName(message_counts_df, allowMissingColumns=True),
                ["day", *_CITY_WINDOW_KEYS],
                aggregate_columns(F.sum, "rides", "messages"),
            )


class SurgeMonitor(StatefulStreamingJob):
    """Aggregate deduplicated surge quotes per city in 1-hour windows sliding every 15 minutes."""

    def update(self, messages_df: DataFrame) -> None:
        is_quote = is_live_demand() & expr(
            " AND ".join(f"{name} IS NOT NULL" for name in _SURGE_QUOTE_COLUMNS)
        )
        self.flows.apply(
            "surge_watch",
            decode_snapshots(messages_df, *_SURGE_QUOTE_COLUMNS),
            self._count,
            is_quote,
        )

    def read(self) -> DataFrame:
        totals_df = self.table("surge_windows", "day").read()
        return totals_df.select(
            *_CITY_WINDOW_KEYS,
            "quotes",
            safe_divide("surge_sum", "quotes").alias("avg_surge"),
            "max_surge",
            (2 * col("high_quotes") > col("quotes")).alias("high_surge"),
        )

    def _count(self, load_id: str, quotes_df: DataFrame) -> None:
        quotes_log = self.log("counted_quotes", "day")
        dated_quotes_df = quotes_df.select(*_SURGE_QUOTE_COLUMNS).withColumn(
            "day", utc_date("booking_timestamp")
        )
        append_deduplicated(
            quotes_log, load_id, dated_quotes_df, dated_quotes_df.columns
        )
        surge = col("surge_multiplier")
        increments_df = _with_time_windows(
            quotes_log.read_load(load_id), "60 minutes", "15 minutes"
        ).withColumns(
            {
                "quotes": lit(1),
                "surge_sum": surge,
                "high_quotes": (surge > HIGH_SURGE).cast("int"),
                "max_surge": surge,
            }
        )
        agg_exprs = [
            *aggregate_columns(F.sum, "quotes", "surge_sum", "high_quotes"),
            *aggregate_columns(F.max, "max_surge"),
        ]
        windows_table = self.table("surge_windows", "day")
        merge_increments(
            windows_table,
            load_id,
            increments_df,
            ["day", *_CITY_WINDOW_KEYS],
            agg_exprs,
        )


@dataclass(frozen=True)
class FinalHourlyBookings(StatefulStreamingJob):
    """Count distinct rides per booking hour with bounded state, emitting each final count once.

    Broker time is the only clock: an hourly window closes `grace_minutes` after it ends.
    Spark's watermark alone would silently drop late events, and a single far-future booking
    timestamp would close every window at once. An upstream flow therefore quarantines such events
    in `missed_events` and adds broker-time heartbeat rows, which alone advance the watermark.
    """

    grace_minutes: int = 120

    def update(self, messages_df: DataFrame) -> None:
        is_booking = is_valid() & col("booking_timestamp").isNotNull()
        triage_batch = partial(self._triage, self._clock())
        self.flows.apply(
            "triage",
            decode_snapshots(messages_df, "booking_timestamp"),
            triage_batch,
            is_booking,
        )
        # The triage flow has finished, so no file here belongs to a load that may be rewritten.
        admitted_log = self.log("admitted_events")
        hourly_counts_df = (
            stream_files(self.spark, admitted_log.schema(), in_one_batch=True)
            .parquet(admitted_log.path)
            .withWatermark("booking_timestamp", f"{self.grace_minutes} minutes")
            .groupBy(window("booking_timestamp", "1 hour"), "ride_id")
            .agg(count("ride_id").alias("events"))
            .groupBy("window")
            .agg(
                count("ride_id").alias("bookings"),
                F.sum("events").alias("counted_events"),
            )
            .select(
                col("window.start").alias("hour_start"), "bookings", "counted_events"
            )
        )
        self.flows.apply(
            "hourly_bookings", hourly_counts_df, self.log("hourly_bookings").append
        )

    def missed(self) -> DataFrame:
        """Return excluded events: `late`, or `premature` (booking time after broker time)."""
        return self.log("missed_events").read()

    def read(self) -> DataFrame:
        """Return a row per hour that is closed or has missed events. Open hours have null counts."""
        is_late = col("reason") == "late"
        minutes_late = (
            seconds_between(self._closing_time(), "kafka_timestamp")
            / SECONDS_PER_MINUTE
        )
        missed_stats_df = (
            self.missed()
            .groupBy("hour_start")
            .agg(
                count_if(is_late).alias("late_events"),
                count_distinct(when(is_late, col("ride_id"))).alias("late_rides"),
                count_if(~is_late).alias("premature_events"),
                F.max(when(is_late, greatest(minutes_late, lit(0)))).alias(
                    "max_minutes_late"
                ),
            )
        )
        hourly_df = (
            self.log("hourly_bookings")
            .read()
            .join(missed_stats_df, "hour_start", "full")
        )
        # Hours that closed before the first message arrived appear only through their late events.
        zero_if_closed = when(self._closing_time() <= self._clock(), 0)
        count_exprs = {
            name: coalesce(name, zero_if_closed)
            for name in ("bookings", "counted_events")
        }
        return hourly_df.withColumns(count_exprs).fillna(
            0, ["late_events", "late_rides", "premature_events"]
        )

    def _closing_time(self) -> Column:
        return add_seconds(
            "hour_start", SECONDS_PER_HOUR + self.grace_minutes * SECONDS_PER_MINUTE
        )

    def _clock(self) -> Column:
        """Return the latest broker timestamp seen by the triage flow, or null if there is none."""
        clock_log = self.log("clock")
        micros = (
            clock_log.read().select(F.max("micros")).first()[0]
            if clock_log.exists()
            else None
        )
        return timestamp_micros(lit(micros).cast("bigint"))

    def _triage(
        self, published_until: Column, load_id: str, events_df: DataFrame
    ) -> None:
        rejection_reason = first_match(
            {
                "premature": col("booking_timestamp") > col("kafka_timestamp"),
                "late": greatest("kafka_timestamp", published_until)
                >= self._closing_time(),
            }
        )
        classified_df = events_df.select(
            timestamp_seconds(
                time_bucket("booking_timestamp", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
            ).alias("hour_start"),
            *("ride_id", "booking_timestamp", "kafka_timestamp", "partition", "offset"),
        ).withColumn("reason", rejection_reason)
        self.log("missed_events").append(
            load_id, classified_df.filter("reason IS NOT NULL")
        )
        admitted_df = classified_df.filter("reason IS NULL").select(
            "ride_id", "booking_timestamp"
        )
        self.log("admitted_events").append(
            load_id, admitted_df.union(self._ticks(events_df))
        )
        max_broker_micros = unix_micros(F.max("kafka_timestamp")).alias("micros")
        self.log("clock").append(load_id, events_df.select(max_broker_micros))

    def _ticks(self, events_df: DataFrame) -> DataFrame:
        """Return heartbeat rows (null ride ID) for each elapsed hour and the latest broker time."""
        start_ts = least(F.min("kafka_timestamp"), self._clock())
        end_ts = F.max("kafka_timestamp")
        hour_buckets = sequence(
            time_bucket("first", SECONDS_PER_HOUR),
            time_bucket("last", SECONDS_PER_HOUR),
        )
        hour_starts = transform(
            hour_buckets, lambda hour: timestamp_seconds(hour * SECONDS_PER_HOUR)
        )
        time_range_df = events_df.select(start_ts.alias("first"), end_ts.alias("last"))
        return time_range_df.select(
            lit(None), explode(array_append(hour_starts, col("last")))
        )
