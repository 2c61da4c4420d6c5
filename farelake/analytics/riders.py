"""Rider acquisition, retention and spend metrics. A single guest account may skew the data."""

import string
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lead,
    least,
    lit,
    months_between,
    sequence,
    stack,
    struct,
    translate,
    trim,
    trunc,
    unix_micros,
    when,
    zeroifnull,
)

from farelake.analytics.measures import filter_by_booking_period, revenue, ride_count
from farelake.functions.numbers import exact_sum, percent, safe_divide
from farelake.functions.time import SECONDS_PER_MINUTE, Period, seconds_between
from farelake.operators.graphs import connected_components
from farelake.operators.joins import lookup_join
from farelake.operators.ordered import Fold, Ordering, with_preceding_aggregate
from farelake.operators.ranking import with_running_totals
from farelake.operators.skew import HotKeys
from farelake.storage.scratch import materialize

ACTIVITY_WINDOWS = (1, 7, 28)


def monthly_retention(rides: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort (month of first completed ride)."""
    monthly_activity = (
        rides.filter("is_completed")
        .dropna(subset=["passenger_id", "booking_date"])
        .groupBy("passenger_id", trunc("booking_date", "month").alias("month"))
        .agg(revenue().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("passenger_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_metrics = monthly_activity.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_passengers"), exact_sum("revenue").alias("revenue")
    )
    cohort_size = F.max("active_passengers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_passengers",
        percent("active_passengers", cohort_size).alias("retention_pct"),
        zeroifnull("revenue").alias("revenue"),
    )


def lifetime_value(rides: DataFrame) -> DataFrame:
    """Compute recency, frequency, spend, revenue decile and cumulative share per passenger."""
    passengers = (
        rides.dropna(subset="passenger_id")
        .groupBy("passenger_id")
        .agg(
            ride_count(),
            count_if("is_completed").alias("completed_rides"),
            F.min("booking_timestamp").alias("first_booking"),
            F.max("booking_timestamp").alias("last_booking"),
            zeroifnull(revenue()).alias("revenue"),
        )
    )
    ranked = with_running_totals(
        passengers,
        [desc("revenue"), asc("passenger_id")],
        {"position": lit(1), "spent": col("revenue")},
    )
    return ranked.select(
        *passengers.columns,
        expr("int(10 * (position - 1) div position_total + 1)").alias("revenue_decile"),
        percent("spent", "spent_total").alias("cumulative_share_pct"),
    )


def rolling_active_riders(rides: DataFrame, period: Period) -> DataFrame:
    """Count exact distinct riders over trailing 1, 7 and 28-day windows for each day of the period.

    An active day only counts until the rider's next one, so each rider is counted once per window.
    One pass reduces the data to a count per date and gap length, regardless of rider cardinality.
    """
    max_window = max(ACTIVITY_WINDOWS)
    scan_period = Period(period.start - timedelta(days=max_window - 1), period.end)
    active_days = (
        filter_by_booking_period(rides, scan_period)
        .select("passenger_id", "booking_date")
        .dropna()
        .distinct()
    )
    rider_window = Window.partitionBy("passenger_id").orderBy("booking_date")
    gap_days = datediff(lead("booking_date").over(rider_window), "booking_date")
    gap_counts = (
        active_days.withColumn("pause", least(gap_days, lit(max_window)))
        .groupBy("booking_date", "pause")
        .count()
    )
    window_aggs = (
        F.sum(when(col("age") < days, col("count"))).alias(f"riders_{days}d")
        for days in ACTIVITY_WINDOWS
    )
    counts = (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("pause") - 1)))
        .groupBy(date_add("booking_date", "age").alias("calendar_date"))
        .agg(*window_aggs)
    )
    daily_counts = (
        period.days(rides.sparkSession).join(counts, "calendar_date", "left").fillna(0)
    )
    return daily_counts.withColumn(
        "stickiness", safe_divide("riders_1d", f"riders_{max_window}d")
    )


def rebooking_after_cancellation(
    rides: DataFrame, within_minutes: int = 30
) -> DataFrame:
    """Find the rider's next booking within each cancellation's time limit and whether it completed.

    Each rider's timeline is scanned in reverse. A cancellation produces two rows: a booking row and
    a lookup row that sorts before bookings with the same timestamp, so it cannot match them.
    """
    booking_flags = when(col("is_cancelled"), lit([False, True])).otherwise(lit([True]))
    timeline = materialize(
        rides.dropna(subset=["passenger_id", "booking_timestamp"]).select(
            *("passenger_id", "booking_timestamp", "ride_id", "is_completed"),
            (-unix_micros("booking_timestamp")).alias("age"),
            explode(booking_flags).alias("is_booking"),
        )
    )
    hot_keys = HotKeys.of(timeline, ["passenger_id"])
    reverse_order = Ordering.of(timeline, hot_keys, "age", "is_booking", "ride_id")
    booking = when(
        col("is_booking"), struct("booking_timestamp", "ride_id", "is_completed")
    )
    gap = seconds_between("booking_timestamp", "next.booking_timestamp")
    return (
        with_preceding_aggregate(timeline, reverse_order, "next", Fold.minimum(booking))
        .filter("NOT is_booking")
        .withColumn(
            "next", when(gap <= within_minutes * SECONDS_PER_MINUTE, col("next"))
        )
        .select(
            "ride_id",
            "passenger_id",
            "booking_timestamp",
            col("next.ride_id").alias("next_ride_id"),
            (gap / SECONDS_PER_MINUTE).alias("minutes_to_rebook"),
            coalesce("next.is_completed", lit(False)).alias("recovered"),
        )
    )


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group passengers into connected components by shared email address or phone number.

    Each user of a contact is linked to its minimum passenger ID rather than to every other user,
    so the number of edges grows linearly with the number of accounts sharing it.
    """
    email = translate(
        trim("passenger_email"), string.ascii_uppercase, string.ascii_lowercase
    )
    unpivoted = stack(
        lit(2), lit("email"), email, lit("phone"), trim("passenger_phone")
    )
    contacts = materialize(
        events.select("passenger_id", "passenger_email", "passenger_phone")
        .dropna(subset="passenger_id")
        .distinct()
        .select(col("passenger_id").alias("node"), unpivoted.alias("kind", "value"))
    )
    valid_contacts = contacts.filter(col("value") != "")
    shared_contacts = materialize(
        valid_contacts.groupBy("kind", "value")
        .agg(F.min("node").alias("smallest"), F.max("node").alias("greatest"))
        .filter("smallest != greatest")
    )
    edges = lookup_join(
        valid_contacts, shared_contacts, ["kind", "value"], "node", "inner"
    )
    members = connected_components(edges.select("node", "smallest").toDF("a", "b"))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return (
        contacts.select("node")
        .distinct()
        .join(lookup_join(members, groups, ["component"], "node"), "node", "left")
        .select(
            col("node").alias("passenger_id"),
            coalesce("group_id", "node").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
