"""Shared ride aggregates that keep metric definitions consistent across reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from farelake.functions.numbers import exact_sum
from farelake.functions.rides import if_completed
from farelake.functions.time import Period


def filter_by_booking_period(rides: DataFrame, period: Period) -> DataFrame:
    return rides.filter(period.contains("booking_date"))


def ride_count() -> Column:
    return count("*").alias("rides")


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for rides, completed_rides and cancelled_rides."""
    return [
        ride_count(),
        count_if("is_completed").alias("completed_rides"),
        count_if("is_cancelled").alias("cancelled_rides"),
    ]


def revenue() -> Column:
    """Return the exact sum of completed ride fares, or null if there are none."""
    return exact_sum(if_completed("total_fare"))


def is_tipped() -> Column:
    return col("tip_amount") > 0
