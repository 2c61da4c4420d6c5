"""Streaming tables that track the state of each ride."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    explode,
    lit,
    pmod,
    struct,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from farelake.functions.numbers import aggregate_columns, to_decimal, overflow_value
from farelake.functions.rides import (
    event_time,
    if_completed,
    is_cancelled,
    is_completed,
)
from farelake.functions.time import MICROS_PER_SECOND, SECONDS_PER_MINUTE, utc_date
from farelake.operators.joins import semi_join, anti_join
from farelake.operators.revisions import CHANGE_TYPE
from farelake.quality.rules import VALIDITY_FIELDS, is_valid
from farelake.schema import STATUS
from farelake.sources.reference_data import ReferenceData
from farelake.storage.loads import LoadLog
from farelake.storage.scratch import cached
from farelake.streaming.intake import decode_snapshots
from farelake.streaming.state import (
    SIGN,
    StatefulStreamingJob,
    merge_increments,
    compute_summary_changes,
)

_ARRIVAL_ORDER_COLUMNS = ("kafka_timestamp", "partition", "offset")
_REVENUE_INPUT_COLUMNS = (
    "pickup_city_id",
    "is_completed",
    "is_cancelled",
    "total_fare",
    "tip_amount",
)
_STAGES = ("assigned", "picked_up", "completed", "cancelled")
_COUNT_COLUMNS = ("rides", "completed_rides", "cancelled_rides")
_AMOUNT_SOURCE_COLUMNS = {"revenue": "total_fare", "tips": "tip_amount"}
_FUNNEL_BUCKETS = 4


def _with_status_flags(snapshots: DataFrame, ref_data: ReferenceData) -> DataFrame:
    """Add `is_completed` and `is_cancelled`, both false if the status is missing or unknown."""
    enriched_df = ref_data.with_names(snapshots, [STATUS])
    flags = {
        "is_completed": is_completed(STATUS.silver_name),
        "is_cancelled": is_cancelled(STATUS.silver_name),
    }
    return enriched_df.withColumns(flags).fillna(False, list(flags))


def _sign_if_flagged(flag_col: str) -> Column:
    return when(F.col(flag_col), F.col(SIGN)).otherwise(0)


class _RevenueTotals(StatefulStreamingJob):
    """Aggregates ride counts and revenue by booking day and city, using each ride's latest state.

    When a ride changes, its previous contribution is retracted. Decimals keep this exact to the
    cent. Amounts that would overflow them are left out of the stored sums; instead, the rides
    with each such amount are counted separately.
    """

    def read(self) -> DataFrame:
        def sum_amount(name: str) -> Column:
            overflow_total = zeroifnull(
                F.sum(F.col(f"outsized_{name}") * F.col("rides"))
            )
            return (F.sum(name).cast("double") + overflow_total).alias(name)

        grouped = (
            self.table("daily_revenue", "month")
            .read()
            .groupBy("booking_date", "pickup_city_id")
        )
        return grouped.agg(
            *aggregate_columns(F.sum, *_COUNT_COLUMNS),
            *map(sum_amount, _AMOUNT_SOURCE_COLUMNS),
        )

    def _book(self, load: str, signed_rides: DataFrame) -> None:
        increments = {
            "rides": F.col(SIGN),
            "completed_rides": _sign_if_flagged("is_completed"),
            "cancelled_rides": _sign_if_flagged("is_cancelled"),
            **{
                name: zeroifnull(to_decimal(F.col(SIGN) * if_completed(source_col)))
                for name, source_col in _AMOUNT_SOURCE_COLUMNS.items()
            },
        }
        overflow_cols = {
            f"outsized_{name}": overflow_value(if_completed(col))
            for name, col in _AMOUNT_SOURCE_COLUMNS.items()
        }
        partition_cols = {"month": trunc("booking_date", "month")}
        merge_increments(
            self.table("daily_revenue", "month"),
            load,
            signed_rides.withColumns(partition_cols | overflow_cols | increments),
            ["month", "booking_date", "pickup_city_id", *overflow_cols],
            aggregate_columns(F.sum, *increments),
            keep="rides > 0",
        )


class DailyRevenue(_RevenueTotals):
    """Computes daily revenue directly from staged events, maintaining its own per-ride state."""

    def update(self, events: DataFrame, ref_data: ReferenceData) -> None:
        order_cols = (event_time().alias("event_ts"), "ingest_seq")
        state = struct(
            *order_cols,
            utc_date("booking_timestamp").alias("booking_date"),
            *_REVENUE_INPUT_COLUMNS,
        )
        states = _with_status_flags(events, ref_data).select(
            *VALIDITY_FIELDS, state.alias("state")
        )
        self.flows.apply("daily_revenue", states, self._adjust, keep=is_valid())

    def _adjust(self, load: str, states: DataFrame) -> None:
        changes = compute_summary_changes(
            self.log("ride_states", key="ride_id"),
            load,
            states,
            aggregate_columns(F.max, "state"),
        )
        self._book(load, changes.select(SIGN, "state.*"))


class ChangeFeedRevenue(_RevenueTotals):
    """Computes daily revenue from the fact change feed, whose preimages replace per-ride state."""

    def update(self, change_feed: LoadLog) -> None:
        self.flows.apply("change_feed_revenue", change_feed, self._adjust)

    def _adjust(self, load: str, changes: DataFrame) -> None:
        sign = when(F.col(CHANGE_TYPE).isin("insert", "update_postimage"), 1).otherwise(
            -1
        )
        self._book(
            load,
            changes.select(sign.alias(SIGN), "booking_date", *_REVENUE_INPUT_COLUMNS),
        )


class LiveFunnel(StatefulStreamingJob):
    """Counts the rides that ever reached each stage, by the city in each ride's first message."""

    def update(self, messages: DataFrame, ref_data: ReferenceData) -> None:
        fields = ["pickup_city_id", "driver_id", "pickup_timestamp", STATUS.key]
        stages = _with_status_flags(
            decode_snapshots(messages, *fields), ref_data
        ).select(
            *VALIDITY_FIELDS,
            struct(*_ARRIVAL_ORDER_COLUMNS, "pickup_city_id").alias("first"),
            F.col("driver_id").isNotNull().alias("assigned"),
            F.col("pickup_timestamp").isNotNull().alias("picked_up"),
            F.col("is_completed").alias("completed"),
            F.col("is_cancelled").alias("cancelled"),
        )
        self.flows.apply("live_funnel", stages, self._adjust, keep=is_valid())

    def read(self) -> DataFrame:
        return self.table("live_funnel", "bucket").read().drop("bucket")

    def _adjust(self, load: str, stages: DataFrame) -> None:
        agg_exprs = [
            *aggregate_columns(F.min, "first"),
            *aggregate_columns(F.max, *_STAGES),
        ]
        changes = compute_summary_changes(
            self.log("ride_stages", key="ride_id"), load, stages, agg_exprs
        )
        increments = changes.select(
            pmod("first.pickup_city_id", _FUNNEL_BUCKETS).alias("bucket"),
            "first.pickup_city_id",
            F.col(SIGN).alias("booked"),
            *(_sign_if_flagged(stage).alias(stage) for stage in _STAGES),
        )
        funnel_table = self.table("live_funnel", "bucket")
        group_keys = ["bucket", "pickup_city_id"]
        totals = aggregate_columns(F.sum, "booked", *_STAGES)
        merge_increments(
            funnel_table, load, increments, group_keys, totals, keep="booked > 0"
        )


@dataclass(frozen=True)
class StalledRideAlerts(StatefulStreamingJob):
    """Alerts on inactive open rides, clearing the alert if a message closes or resumes the ride.

    Spark's state store holds an aggregate per ride and emits those a batch updates. It has no
    watermark, since a late message must never reopen a closed ride. Tables store only open rides.
    """

    silent_minutes: int = 120

    def update(self, messages: DataFrame, ref_data: ReferenceData) -> None:
        snapshots = decode_snapshots(messages, STATUS.key, "driver_id")
        # Also aggregate every message, valid or not, under a null ride_id to track stream time.
        ride_ids = array_distinct(array(when(is_valid(), F.col("ride_id")), lit(None)))
        latest_message = F.max(struct(*_ARRIVAL_ORDER_COLUMNS, STATUS.key, "driver_id"))
        rides = (
            _with_status_flags(snapshots, ref_data)
            .withColumn("ride_id", explode(ride_ids))
            .groupBy("ride_id")
            .agg(
                F.min("kafka_timestamp").alias("first_seen"),
                F.max("kafka_timestamp").alias("last_seen"),
                count("*").alias("messages"),
                latest_message[STATUS.key].alias(STATUS.key),
                latest_message["driver_id"].alias("driver_id"),
                F.max(F.col("is_completed") | F.col("is_cancelled")).alias("closed"),
            )
        )
        self.flows.apply("stalled_rides", rides, self._track, output_mode="update")

    def read(self) -> DataFrame:
        return self.table("stalled_rides").read()

    def _track(self, load: str, updates: DataFrame) -> None:
        open_rides = self.table("open_rides", "day")
        alerts = self.table("stalled_rides")
        with cached(updates):
            stream_time_micros = updates.select(
                F.max(unix_micros("last_seen"))
            ).first()[0]
            if stream_time_micros is None and alerts.exists():
                return
            open_df = (
                updates.filter("ride_id IS NOT NULL AND NOT closed")
                .drop("closed")
                .withColumn("day", utc_date("last_seen"))
            )
            if not open_rides.exists():
                open_rides.replace(open_df, load)
            elif open_rides.needs(load):
                stale_df = semi_join(open_rides.read(), updates, ["ride_id"])
                partitions = open_rides.partitions_of(stale_df, open_df)
                unchanged_df = anti_join(
                    open_rides.read(partitions), updates, ["ride_id"]
                )
                open_rides.rewrite(load, partitions, unchanged_df.unionByName(open_df))
        idle_micros = lit(stream_time_micros).cast("bigint") - unix_micros("last_seen")
        stalled_df = open_rides.read().filter(
            idle_micros > self.silent_minutes * SECONDS_PER_MINUTE * MICROS_PER_SECOND
        )
        alerts.replace(stalled_df.drop("day"))
