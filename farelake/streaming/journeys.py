"""Streaming tables for rider sessionization and request-to-pickup interval joins."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    sequence,
)

from farelake.functions.numbers import aggregate_columns
from farelake.functions.time import (
    SECONDS_PER_DAY,
    SECONDS_PER_MINUTE,
    seconds_between,
    add_seconds,
    time_bucket,
    utc_date,
)
from farelake.operators.joins import left_join_where, lookup_join, anti_join
from farelake.operators.sessions import with_session_start
from farelake.operators.skew import SHARD, HotKeys
from farelake.quality.rules import is_valid
from farelake.storage.scratch import cached
from farelake.storage.tables import Partitions
from farelake.streaming.intake import is_live_demand, decode_snapshots
from farelake.streaming.state import StatefulStreamingJob


@dataclass(frozen=True)
class RiderSessions(StatefulStreamingJob):
    """Groups each rider's bookings into sessions. A late-arriving booking can merge two sessions.

    A batch reopens only its riders' sessions that end near or after their earliest new booking,
    and recomputes them from the booking log partitions they cover.
    """

    gap_minutes: int = 30

    def update(self, messages: DataFrame) -> None:
        snapshots = decode_snapshots(
            messages, "booking_timestamp", "passenger_id", "pickup_timestamp"
        )
        is_booking = is_live_demand() & col("passenger_id").isNotNull()
        self.flows.apply("rider_sessions", snapshots, self._merge, keep=is_booking)

    def read(self) -> DataFrame:
        return self.table("rider_sessions", "day").read().drop("day")

    def _merge(self, load: str, snapshots: DataFrame) -> None:
        table = self.table("rider_sessions", "day")
        log = self.log("bookings", "day")
        if not table.needs(load):
            return
        bookings = snapshots.select(
            utc_date("booking_timestamp").alias("day"),
            *("passenger_id", "booking_timestamp", "ride_id"),
            col("pickup_timestamp").isNotNull().alias("picked_up"),
        )
        log.append(load, bookings.distinct())
        new_bookings = log.read_load(load)
        if not table.exists():
            table.replace(self._sessions(new_bookings), load)
            return

        cutoff = add_seconds(
            F.min("booking_timestamp"), -self.gap_minutes * SECONDS_PER_MINUTE
        )
        cutoffs = new_bookings.groupBy("passenger_id").agg(cutoff.alias("since"))
        session_keys = ["passenger_id", "first_booking"]
        with cached(
            _filter_since_rider_cutoff(table.read(), cutoffs, "last_booking")
        ) as reopened_df:
            start_times = cutoffs.union(reopened_df.select(session_keys))
            start_times = start_times.groupBy("passenger_id").agg(
                *aggregate_columns(F.min, "since")
            )
            with cached(
                self._sessions(
                    _filter_since_rider_cutoff(
                        log.read(), start_times, "booking_timestamp"
                    )
                )
            ) as recomputed_df:
                partitions = table.partitions_of(reopened_df, recomputed_df)
                unchanged_df = anti_join(
                    table.read(partitions), reopened_df, session_keys
                )
                table.rewrite(load, partitions, unchanged_df.unionByName(recomputed_df))

    def _sessions(self, bookings: DataFrame) -> DataFrame:
        gap_seconds = self.gap_minutes * SECONDS_PER_MINUTE
        return (
            with_session_start(
                bookings, "passenger_id", "booking_timestamp", gap_seconds
            )
            .groupBy("passenger_id", "session_start", "ride_id")
            .agg(*aggregate_columns(F.max, "booking_timestamp", "picked_up"))
            .groupBy("passenger_id", col("session_start").alias("first_booking"))
            .agg(
                F.max("booking_timestamp").alias("last_booking"),
                count("*").alias("rides"),
                count_if("picked_up").alias("picked_up_rides"),
            )
            .withColumn("day", utc_date("last_booking"))
        )


def _filter_since_rider_cutoff(
    df: DataFrame, cutoffs: DataFrame, timestamp_col: str
) -> DataFrame:
    """Keep rows at or after each rider's `since` cutoff, pruning days before the earliest one."""
    first_day = cutoffs.select(F.min(utc_date("since"))).first()[0]
    recent_df = df.filter(col("day") >= lit(first_day).cast("date"))
    joined_df = lookup_join(
        recent_df, cutoffs, ["passenger_id"], timestamp_col, "inner"
    )
    return joined_df.filter(col(timestamp_col) >= col("since")).drop("since")


@dataclass(frozen=True)
class PickupMatches(StatefulStreamingJob):
    """Left-joins ride requests to the pickups that follow within `within_minutes`.

    Unlike a stream-stream outer join, it emits an unmatched request immediately and matches it
    whenever its pickup arrives. A batch recomputes only the request days it can affect.
    """

    within_minutes: int = 60

    def update(self, messages: DataFrame) -> None:
        progress_cols = [
            "driver_id",
            "pickup_timestamp",
            "dropoff_timestamp",
            "cancellation_reason_id",
        ]
        is_request = expr(" AND ".join(f"{name} IS NULL" for name in progress_cols))
        is_pickup = (
            col("pickup_timestamp").isNotNull() & col("dropoff_timestamp").isNull()
        )
        is_milestone = is_valid() & (is_request | is_pickup)
        snapshots = decode_snapshots(messages, *progress_cols)
        self.flows.apply("pickup_matches", snapshots, self._merge, keep=is_milestone)

    def read(self) -> DataFrame:
        return self.table("pickup_matches", "day").read().drop("day")

    def _merge(self, load: str, snapshots: DataFrame) -> None:
        table = self.table("pickup_matches", "day")
        log = self.log("milestones", "day")
        if not table.needs(load):
            return
        milestones = snapshots.select(
            utc_date("kafka_timestamp").alias("day"),
            col("pickup_timestamp").isNull().alias("is_request"),
            *("ride_id", "partition", "offset", "kafka_timestamp", "driver_id"),
        )
        log.append(load, milestones)
        new_milestones = log.read_load(load)
        if not table.exists():
            table.replace(self._matches(new_milestones), load)
            return

        max_wait_seconds = self.within_minutes * SECONDS_PER_MINUTE

        def get_partitions(last_day: Column) -> Partitions:
            days = sequence(
                utc_date(add_seconds("kafka_timestamp", -max_wait_seconds)), last_day
            )
            return table.partitions_of(
                new_milestones.select(explode(days).alias("day"))
            )

        request_days = get_partitions(col("day"))
        pickup_days = get_partitions(
            date_add("day", math.ceil(max_wait_seconds / SECONDS_PER_DAY))
        )
        table.rewrite(load, request_days, self._matches(log.read(pickup_days)))

    def _matches(self, milestones: DataFrame) -> DataFrame:
        max_wait_seconds = self.within_minutes * SECONDS_PER_MINUTE
        bucket = time_bucket("kafka_timestamp", max_wait_seconds)
        requests = milestones.filter("is_request").select(
            "ride_id",
            col("partition").alias("request_partition"),
            col("offset").alias("request_offset"),
            col("kafka_timestamp").alias("requested_at"),
            "day",
            bucket.alias("span"),
        )
        pickups = milestones.filter("NOT is_request").select(
            "ride_id",
            col("partition").alias("pickup_partition"),
            col("offset").alias("pickup_offset"),
            col("kafka_timestamp").alias("picked_up_at"),
            "driver_id",
            explode(array(bucket - 1, bucket)).alias("span"),
        )
        hot_keys = HotKeys.of(requests, ["ride_id", "span"])
        return left_join_where(
            hot_keys.deal(requests, "request_offset"),
            hot_keys.copy_for_shuffle(pickups),
            ["ride_id", "span", SHARD],
            seconds_between("requested_at", "picked_up_at").between(
                0, max_wait_seconds
            ),
        ).drop("span", SHARD)
