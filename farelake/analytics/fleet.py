"""Driver and vehicle utilization reports. A trip is a ride whose dropoff is after its pickup."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from farelake.functions.numbers import exact_sum
from farelake.functions.rides import was_driven
from farelake.functions.time import (
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    seconds_between,
    time_bucket,
)
from farelake.operators.intervals import compute_daily_peaks, find_overlapping_pairs
from farelake.operators.ordered import (
    Fold,
    Ordering,
    with_preceding_aggregate,
    with_lag,
)
from farelake.operators.proximity import distance_metres
from farelake.operators.skew import HotKeys

PICKUP = "pickup_timestamp"
DROPOFF = "dropoff_timestamp"

METRES_PER_MILE = 1609.344
MAX_SPEED_MPH = 100


def driver_shifts(
    rides: DataFrame, hot_keys: HotKeys, break_minutes: int = 120
) -> DataFrame:
    """Sessionize each driver's trips into shifts and compute utilization per shift.

    A trip starts a new shift if it begins more than `break_minutes` after all earlier trips have ended.
    Overlapping trip time is counted once.
    """
    max_gap_seconds = break_minutes * SECONDS_PER_MINUTE
    ordering = Ordering.of(
        _filter_driven_trips(rides), hot_keys.without_null(), PICKUP, DROPOFF, "ride_id"
    )
    trips = with_preceding_aggregate(
        _filter_driven_trips(rides), ordering, "busy_until", Fold.maximum(col(DROPOFF))
    )
    is_same_shift = seconds_between("busy_until", PICKUP) <= max_gap_seconds
    non_overlapping_micros = greatest(
        micros_between(greatest(PICKUP, "busy_until"), DROPOFF), lit(0)
    )
    # Trips that start in the same `max_gap_seconds` time bucket always share a shift, so
    # pre-aggregate by bucket before the per-driver window sort.
    buckets = trips.groupBy(
        "driver_id", time_bucket(PICKUP, max_gap_seconds).alias("span")
    ).agg(
        F.min(when(is_same_shift, None).otherwise(col(PICKUP))).alias("opened"),
        F.max(DROPOFF).alias("ended"),
        count("*").alias("trips"),
        exact_sum("total_fare").alias("fares"),
        F.sum(non_overlapping_micros).alias("busy"),
    )
    shift_start = F.max("opened").over(Window.partitionBy("driver_id").orderBy("span"))
    return (
        buckets.withColumn("shift_start", shift_start)
        .groupBy("driver_id", "shift_start")
        .agg(
            F.max("ended").alias("shift_end"),
            F.sum("trips").alias("trips"),
            zeroifnull(exact_sum("fares")).alias("fares"),
            (F.sum("busy") / (SECONDS_PER_MINUTE * MICROS_PER_SECOND)).alias(
                "busy_minutes"
            ),
            (F.sum("busy") / micros_between("shift_start", F.max("ended"))).alias(
                "utilization"
            ),
        )
    )


def deadhead_legs(
    rides: DataFrame, hot_keys: HotKeys, break_minutes: int = 120
) -> DataFrame:
    """Compute idle time and straight-line miles from each dropoff to the driver's next pickup.

    Breaks and overlapping trips are excluded. `is_unreachable` flags legs whose implied speed exceeds
    MAX_SPEED_MPH, which suggests a shared account or a spoofed location.
    """
    ordering = Ordering.of(
        _filter_driven_trips(rides), hot_keys.without_null(), PICKUP, "ride_id"
    )
    dropoff = struct("ride_id", DROPOFF, "dropoff_latitude", "dropoff_longitude")
    legs = with_lag(_filter_driven_trips(rides), ordering, {"last": dropoff})
    idle_minutes = seconds_between(f"last.{DROPOFF}", PICKUP) / SECONDS_PER_MINUTE
    metres = distance_metres(
        ("last.dropoff_latitude", "last.dropoff_longitude"),
        ("pickup_latitude", "pickup_longitude"),
    )
    return legs.filter(idle_minutes.between(0, break_minutes)).select(
        "driver_id",
        "ride_id",
        col("last.ride_id").alias("previous_ride_id"),
        idle_minutes.alias("idle_minutes"),
        (metres / METRES_PER_MILE).alias("empty_miles"),
        (metres / METRES_PER_MILE > MAX_SPEED_MPH * idle_minutes / 60).alias(
            "is_unreachable"
        ),
    )


def overlapping_rides(rides: DataFrame) -> DataFrame:
    """Return pairs of trips by the same driver whose recorded times overlap."""
    trips = _filter_driven_trips(rides).select(
        "driver_id", "ride_id", "vehicle_id", PICKUP, DROPOFF
    )
    ride_id_columns = ("earlier.ride_id", "later.ride_id")
    overlap_end = least(f"earlier.{DROPOFF}", f"later.{DROPOFF}")
    return find_overlapping_pairs(
        trips, "driver_id", "ride_id", PICKUP, DROPOFF
    ).select(
        "driver_id",
        least(*ride_id_columns).alias("first_ride_id"),
        greatest(*ride_id_columns).alias("second_ride_id"),
        seconds_between(f"later.{PICKUP}", overlap_end).alias("overlap_seconds"),
        (col("earlier.vehicle_id") == col("later.vehicle_id")).alias("same_vehicle"),
    )


def peak_concurrent_rides(rides: DataFrame) -> DataFrame:
    """Return the peak concurrent trip count per pickup city and day, and when it was first reached."""
    trips = _filter_driven_trips(rides, having="pickup_city_id")
    return compute_daily_peaks(
        trips, "pickup_city_id", PICKUP, DROPOFF
    ).withColumnsRenamed(
        {"day": "service_date", "intervals": "trips", "peak": "peak_trips"}
    )


def _filter_driven_trips(rides: DataFrame, having: str = "driver_id") -> DataFrame:
    return rides.filter(was_driven() & col(having).isNotNull())
