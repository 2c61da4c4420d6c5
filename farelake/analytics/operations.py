"""KPIs and reports on demand, cancellations and wait times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_format,
    datediff,
    dayofweek,
    explode,
    floor,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from farelake.analytics.measures import (
    filter_by_booking_period,
    is_tipped,
    outcome_counts,
    revenue,
    ride_count,
)
from farelake.functions.bands import (
    distance_band,
    coalesce_unknown,
    surge_band,
    time_of_day,
)
from farelake.functions.numbers import (
    aggregate_columns,
    exact_sum,
    percent,
    safe_divide,
)
from farelake.functions.rides import if_completed
from farelake.functions.time import Period
from farelake.operators.percentiles import exact_percentiles
from farelake.storage.scratch import materialize

LONG_WAIT_MINUTES = 10


def overview_kpis(rides: DataFrame, period: Period) -> DataFrame:
    """Return the dashboard's KPIs as a single row."""
    return filter_by_booking_period(rides, period).agg(
        *outcome_counts(),
        count_distinct("passenger_id").alias("passengers"),
        count_distinct("driver_id").alias("drivers"),
        revenue().alias("revenue"),
        exact_sum(if_completed("tip_amount")).alias("tips"),
        F.sum(if_completed("distance_miles")).alias("miles"),
        avg(if_completed("total_fare")).alias("avg_fare"),
        avg("surge_multiplier").alias("avg_surge"),
        avg("rating").alias("avg_rating"),
        percent(count_if("is_cancelled"), count("*")).alias("cancellation_rate_pct"),
        percent(count_if(is_tipped()), count("*")).alias("tipped_pct"),
    )


def city_day_summary(rides: DataFrame) -> DataFrame:
    """Return ride count, revenue and first and last booking times per booking date and pickup city."""
    return rides.groupBy("booking_date", "pickup_city_id").agg(
        ride_count(),
        revenue().alias("revenue"),
        F.min("booking_timestamp").alias("first_booking"),
        F.max("booking_timestamp").alias("last_booking"),
    )


def slicer_cube(rides: DataFrame) -> DataFrame:
    """Compute dashboard measures for every combination of the four filters; null means all values.

    `cube` with an exact distinct count would shuffle every passenger sixteen times. Instead, the cube
    runs on totals pre-aggregated at the finest grain, and distinct passengers are counted separately.
    """
    dimensions = {
        "pickup_city": coalesce_unknown("pickup_city_name"),
        "payment_method": coalesce_unknown("payment_method_name"),
        "vehicle_type": coalesce_unknown("vehicle_type"),
        "time_of_day": time_of_day(),
    }
    passenger_cells = materialize(
        rides.withColumns(dimensions)
        .groupBy("passenger_id", *dimensions)
        .agg(*outcome_counts(), revenue().alias("revenue"))
    )
    counts = aggregate_columns(F.sum, "rides", "completed_rides", "cancelled_rides")
    revenue_sum = exact_sum("revenue").alias("revenue")
    totals = (
        passenger_cells.groupBy(*dimensions)
        .agg(*counts, revenue_sum)
        .cube(*dimensions)
        .agg(*counts, revenue_sum)
    )
    passenger_counts = _count_passengers_per_cell(passenger_cells, list(dimensions))
    return (
        totals.unionByName(passenger_counts, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            *counts,
            zeroifnull(F.max("passengers")).alias("passengers"),
            F.max("revenue").alias("revenue"),
        )
    )


def _count_passengers_per_cell(
    passenger_cells: DataFrame, dimensions: list[str]
) -> DataFrame:
    """Compute the exact distinct passenger count per cube cell from the finest-grain cells.

    Each passenger's cells are collected once into an array, bounded by the cube size, and rolled up
    within it. The array is deduplicated by sorting, so a task holds one count per cell and no
    per-passenger state. `array_distinct` would compare all pairs of structs.
    """

    def roll_up(cell: Column) -> Column:
        fields = (
            when(bit_get("subset", lit(bit)) == 1, cell[name]).alias(name)
            for bit, name in enumerate(dimensions)
        )
        return struct(*fields)

    def is_first_occurrence(cell: Column, index: Column) -> Column:
        return ~cell.eqNullSafe(get("cells", index - 1))

    return (
        passenger_cells.filter(col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(collect_list(struct(*dimensions)).alias("cells"))
        .withColumn("subset", explode(lit(list(range(2 ** len(dimensions))))))
        .select(sort_array(transform("cells", roll_up)).alias("cells"))
        .select(inline(F.filter("cells", is_first_occurrence)))
        .groupBy(*dimensions)
        .agg(count("*").alias("passengers"))
    )


def ride_band_mix(rides: DataFrame) -> DataFrame:
    """Aggregate rides, cancellations, revenue and wait time by time of day, distance band and surge band."""
    return rides.groupBy(
        time_of_day().alias("time_of_day"),
        distance_band().alias("distance_band"),
        surge_band().alias("surge_band"),
    ).agg(
        ride_count(),
        count_if("is_cancelled").alias("cancelled_rides"),
        revenue().alias("revenue"),
        avg("wait_minutes").alias("avg_wait_minutes"),
    )


def demand_heatmap(rides: DataFrame, period: Period) -> DataFrame:
    """Return bookings and average surge for each of the 168 hours of the week, including hours with no rides."""
    hourly_metrics = (
        filter_by_booking_period(rides, period)
        .groupBy(dayofweek("booking_date").alias("day_of_week"), "booking_hour")
        .agg(ride_count(), avg("surge_multiplier").alias("avg_surge"))
    )
    first_week = Period(period.start, period.start + timedelta(days=6))
    grid = first_week.days(rides.sparkSession, "day").select(
        dayofweek("day").alias("day_of_week"),
        explode(sequence(lit(0), lit(23))).alias("booking_hour"),
        date_format("day", "EEEE").alias("day_name"),
        (floor(datediff(lit(period.end), "day") / 7) + 1).alias("such_days"),
    )
    join_keys = ["day_of_week", "booking_hour"]
    return (
        grid.join(hourly_metrics, join_keys, "left")
        .fillna(0, "rides")
        .withColumn("rides_per_day", safe_divide("rides", "such_days"))
        .select(*join_keys, "day_name", "rides", "rides_per_day", "avg_surge")
    )


def cancellation_reason_breakdown(rides: DataFrame) -> DataFrame:
    """Break down cancellations by city and reason, with counts after driver assignment and after pickup."""
    is_cancelled = col("is_cancelled")
    fees = zeroifnull(exact_sum(when(is_cancelled, col("total_fare"))))
    reason_totals = rides.groupBy(
        coalesce_unknown("pickup_city_name").alias("pickup_city"),
        coalesce_unknown("cancellation_reason_name").alias("reason"),
    ).agg(
        ride_count(),
        count_if(is_cancelled).alias("cancelled_rides"),
        count_if(is_cancelled & col("driver_id").isNotNull()).alias("after_assignment"),
        count_if(is_cancelled & col("pickup_timestamp").isNotNull()).alias(
            "after_pickup"
        ),
        fees.alias("fees"),
    )

    def percent_of_city_total(column: str) -> Column:
        return percent(
            "cancelled_rides", F.sum(column).over(Window.partitionBy("pickup_city"))
        )

    share_columns = {
        "pct_of_city_cancellations": percent_of_city_total("cancelled_rides"),
        "pct_of_city_rides": percent_of_city_total("rides"),
    }
    return (
        reason_totals.withColumns(share_columns)
        .filter("cancelled_rides > 0")
        .drop("rides")
    )


def wait_time_percentiles(rides: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 wait times per city and booking hour.

    Wait times have one-second resolution, so even the largest city has only a few thousand distinct values.
    """
    long_wait_count = when(
        col("wait_minutes") > LONG_WAIT_MINUTES, col("count")
    ).otherwise(0)
    return exact_percentiles(
        rides.filter(col("wait_minutes") >= 0),
        ["pickup_city_id", "booking_hour"],
        "wait_minutes",
        {"p50_wait": 0.5, "p90_wait": 0.9, "p99_wait": 0.99},
        F.sum("count").alias("rides"),
        F.sum(long_wait_count).alias(f"over_{LONG_WAIT_MINUTES}_minutes"),
    )
