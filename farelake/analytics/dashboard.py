"""The five dashboard datasets, each computed for a range of booking dates."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    lit,
    posexplode,
    struct,
    when,
    width_bucket,
    zeroifnull,
)

from farelake.analytics.measures import (
    filter_by_booking_period,
    is_tipped,
    outcome_counts,
    revenue,
    ride_count,
)
from farelake.functions import bands
from farelake.functions.numbers import exact_sum, rounded_mean, rounded_ratio
from farelake.functions.rides import if_completed
from farelake.functions.time import Period
from farelake.operators.joins import lookup_join
from farelake.operators.ranking import with_running_totals
from farelake.operators.sizes import broadcast_if_small
from farelake.plans.dimensions import DRIVER, PASSENGER, VEHICLE
from farelake.plans.gold import Gold
from farelake.plans.star import StarSchema
from farelake.schema import LOOKUPS
from farelake.session import run_concurrently
from farelake.storage.scratch import materialize
from farelake.storage.tables import Table

# Hotspot grid dimensions and the minimum ride count for a cell to be shown.
GRID_COLUMNS = 14
GRID_ROWS = 10
MIN_RIDES_PER_CELL = 5

PICKUP_COORDINATE_COLUMNS = ["pickup_latitude", "pickup_longitude"]
_DETAIL_ID_COLUMNS = ("ride_id", "driver_id", "passenger_id", "vehicle_id")
_DETAIL_METRIC_COLUMNS = (
    *("distance_miles", "duration_minutes", "wait_minutes", "actual_ride_minutes"),
    *("base_fare", "subtotal", "tip_amount", "total_fare", "fare_per_mile"),
    *(
        "surge_multiplier",
        "rating",
        *PICKUP_COORDINATE_COLUMNS,
        "is_completed",
        "is_cancelled",
    ),
)
HOTSPOT_INPUT_COLUMNS = [
    *PICKUP_COORDINATE_COLUMNS,
    *("booking_date", "is_completed", "total_fare", "surge_multiplier", "wait_minutes"),
]


@dataclass(frozen=True)
class DashboardFilters:
    """Shared dashboard filters. Each field lists the allowed values; None disables that filter."""

    pickup_city: Sequence[str] | None = None
    payment_method_name: Sequence[str] | None = None
    vehicle_type: Sequence[str] | None = None
    time_of_day: Sequence[str] | None = None

    def apply(self, df: DataFrame) -> DataFrame:
        for column, values in asdict(self).items():
            if values is not None:
                df = df.filter(col(column).isin(list(values)))
        return df


def driver_revenue_rank(rides: DataFrame, period: Period) -> DataFrame:
    """Rank drivers by descending revenue, nulls last. Unassigned rides are ranked as one group."""
    totals = (
        filter_by_booking_period(rides, period)
        .groupBy("driver_id")
        .agg(revenue().alias("revenue"))
    )
    sort_keys = [desc_nulls_last("revenue"), asc_nulls_first("driver_id")]
    return with_running_totals(
        totals, sort_keys, {"driver_revenue_rank": lit(1)}
    ).select(
        "driver_id",
        col("revenue").alias("driver_total_revenue"),
        "driver_revenue_rank",
    )


def rides_detail(
    star: StarSchema, period: Period, slicers: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """Return one denormalized row per ride, with current profiles, driver rank, calendar attributes and bands.

    Slicers are applied before the joins. They do not affect the driver rank, which covers the whole period.
    """
    lookup_columns = (lookup.fact_name for lookup in LOOKUPS)
    input_columns = [
        *_DETAIL_ID_COLUMNS,
        *lookup_columns,
        "booking_date",
        "booking_hour",
        *_DETAIL_METRIC_COLUMNS,
    ]
    rating = col("driver_rating").alias("driver_rating_current")
    current_drivers = star.current(DRIVER).select("driver_id", "driver_name", rating)
    jobs = [
        partial(star.rides_to_reuse, period, input_columns),
        partial(materialize, current_drivers),
    ]
    rides, drivers = run_concurrently(current_drivers.sparkSession, jobs)
    ranks = driver_revenue_rank(rides, period)
    driver_columns = ["driver_name", "driver_rating_current", *ranks.columns[1:]]
    joins = [
        (
            "driver_id",
            materialize(ranks.join(drivers, "driver_id", "left")),
            driver_columns,
        ),
        ("passenger_id", star.current(PASSENGER), ["passenger_name"]),
        (
            "vehicle_id",
            star.current(VEHICLE.tracked_only()),
            ["vehicle_model", "vehicle_color"],
        ),
    ]
    detail = slicers.apply(
        filter_by_booking_period(rides, period).withColumns(
            _label_columns() | _band_columns()
        )
    )
    for join_key, dimension, columns in joins:
        lookup_df = dimension.select(join_key, *columns)
        detail = lookup_join(
            detail, lookup_df, [join_key], "ride_id", find_hot=star.hot_keys
        )

    day_columns = [
        "day_name",
        "day_of_week",
        "is_weekend",
        "year_month",
        "week_start_date",
    ]
    days = star.calendar(period).select(
        col("calendar_date").alias("booking_date"), *day_columns
    )
    return detail.join(broadcast_if_small(days), "booking_date", "left").select(
        *_DETAIL_ID_COLUMNS,
        *(name for _, _, columns in joins for name in columns),
        *("ride_status_name", "payment_method_name", *_label_columns()),
        *("booking_date", "booking_hour", *day_columns, *_band_columns()),
        *_DETAIL_METRIC_COLUMNS,
        *(value.alias(name) for name, value in _additive_measures().items()),
    )


def _label_columns() -> dict[str, Column]:
    reason = coalesce("cancellation_reason_name", lit(bands.NOT_CANCELLED))
    return {
        "cancellation_reason_name": reason,
        "vehicle_type": bands.coalesce_unknown("vehicle_type"),
        "vehicle_make": bands.coalesce_unknown("vehicle_make"),
        "pickup_city": bands.coalesce_unknown("pickup_city_name"),
        "dropoff_city": bands.coalesce_unknown("dropoff_city_name"),
    }


def _band_columns() -> dict[str, Column]:
    return {
        "time_of_day": bands.time_of_day(),
        "distance_band": bands.distance_band(),
        "surge_band": bands.surge_band(),
    }


def _additive_measures() -> dict[str, Column]:
    """Return flags and conditional amounts that charts can sum or average directly."""

    def to_indicator(flag: Column) -> Column:
        return zeroifnull(flag.cast("double"))

    return {
        "is_tipped": is_tipped(),
        "is_cancelled_num": to_indicator(col("is_cancelled")),
        "is_tipped_num": to_indicator(is_tipped()),
        "is_tipped_pct": 100 * to_indicator(is_tipped()),
        "completed_revenue": if_completed("total_fare"),
        "completed_tips": if_completed("tip_amount"),
        "completed_miles": if_completed("distance_miles"),
    }


def daily_trend(rides: DataFrame, calendar: DataFrame, period: Period) -> DataFrame:
    """Return daily rides, revenue, rates and seven-day moving averages, including days with no rides.

    Rides are pre-aggregated by day, so the join and the window process only one row per day.
    """
    daily_metrics = (
        filter_by_booking_period(rides, period)
        .groupBy("booking_date")
        .agg(
            *outcome_counts(),
            revenue().alias("revenue"),
            rounded_mean(if_completed("total_fare"), 2).alias("avg_fare"),
            rounded_mean("surge_multiplier", 3).alias("avg_surge"),
            rounded_mean("wait_minutes", 1).alias("avg_wait_minutes"),
        )
    )
    date_spine = calendar.select(
        col("calendar_date").alias("booking_date"), "day_name", "is_weekend"
    )
    all_days = filter_by_booking_period(date_spine, period).join(
        daily_metrics, "booking_date", "left"
    )
    window_7d = Window.orderBy("booking_date").rowsBetween(-6, 0)

    def moving_average(column: str, digits: int) -> Column:
        return rounded_ratio(
            F.sum(column).over(window_7d), count("*").over(window_7d), digits
        )

    derived_columns = {
        "cancellation_rate_pct": rounded_ratio(
            100 * col("cancelled_rides"), "rides", 2
        ),
        "revenue_7d_avg": moving_average("revenue", 2),
        "rides_7d_avg": moving_average("rides", 1),
        "revenue": F.round("revenue", 2),
    }
    zero_fill_columns = ["rides", "completed_rides", "cancelled_rides", "revenue"]
    return (
        all_days.fillna(0, zero_fill_columns)
        .withColumns(derived_columns)
        .orderBy("booking_date")
    )


def ride_funnel(rides: DataFrame, period: Period) -> DataFrame:
    """Count rides at each stage from booking to completion. Stages are counted independently."""
    stages = {
        "Booked": count("*"),
        "Driver assigned": count("driver_id"),
        "Picked up": count("pickup_timestamp"),
        "Completed": count_if("is_completed"),
    }
    counts = filter_by_booking_period(rides, period).agg(
        array(*stages.values()).alias("counts")
    )
    return (
        counts.select("counts", posexplode("counts").alias("position", "rides"))
        .select(
            (col("position") + 1).alias("stage_order"),
            lit(list(stages))[col("position")].alias("stage"),
            "rides",
            rounded_ratio(100 * col("rides"), col("counts")[0], 1).alias(
                "pct_of_booked"
            ),
        )
        .orderBy("stage_order")
    )


def pickup_extent() -> Column:
    """Return an aggregate expression for the bounding box of the pickup coordinates."""
    return struct(
        F.min("pickup_longitude").alias("west"),
        F.max("pickup_longitude").alias("east"),
        F.min("pickup_latitude").alias("south"),
        F.max("pickup_latitude").alias("north"),
    ).alias("extent")


def grid_cell() -> dict[str, Column]:
    """Return a pickup's lon_bin and lat_bin within the `extent` column; null for an axis with zero range.

    Points on the east or north edge fall in an overflow bin. lat_bin is negated to plot north at the top.
    """
    return {
        "lon_bin": width_bucket(
            "pickup_longitude", "extent.west", "extent.east", GRID_COLUMNS
        ),
        "lat_bin": -width_bucket(
            "pickup_latitude", "extent.south", "extent.north", GRID_ROWS
        ),
    }


def pickup_hotspots(rides: DataFrame, period: Period) -> DataFrame:
    """Bin the period's pickups into a grid and return cells with at least MIN_RIDES_PER_CELL, busiest first.

    `rides` is scanned twice, so it should be materialized.
    """
    pickups = filter_by_booking_period(rides, period).dropna(
        subset=PICKUP_COORDINATE_COLUMNS
    )
    bin_columns = grid_cell()
    return (
        pickups.withColumn("extent", pickups.agg(pickup_extent()).scalar())
        .withColumns(bin_columns)
        .groupBy(*bin_columns)
        .agg(
            ride_count(),
            F.round(revenue(), 2).alias("revenue"),
            rounded_mean("surge_multiplier", 2).alias("avg_surge"),
            rounded_mean("wait_minutes", 1).alias("avg_wait_minutes"),
        )
        .filter(col("rides") >= MIN_RIDES_PER_CELL)
        .dropna(subset=list(bin_columns))
        .orderBy(desc("rides"), *bin_columns)
    )


def rider_cohorts(rides: DataFrame, period: Period) -> DataFrame:
    """Group passengers into cohorts by ride count and compute each cohort's share of revenue."""
    passengers = (
        filter_by_booking_period(rides, period)
        .groupBy("passenger_id")
        .agg(ride_count(), revenue().alias("spent"))
    )
    cohorts = passengers.groupBy(
        bands.ride_count_band(col("rides")).alias("ride_band")
    ).agg(
        count("*").alias("passengers"),
        F.sum("rides").alias("rides"),
        F.min("rides").alias("fewest_rides"),
        exact_sum("spent").alias("spent"),
        count("spent").alias("spenders"),
    )
    total_revenue = exact_sum("spent", Window.partitionBy())
    return (
        cohorts.withColumns(
            {
                "revenue": F.round("spent", 2),
                "revenue_share_pct": rounded_ratio(
                    "spent", total_revenue, 2, times=100
                ),
                "avg_revenue_per_passenger": rounded_ratio("spent", "spenders", 2),
            }
        )
        .orderBy("fewest_rides")
        .drop("fewest_rides", "spent", "spenders")
    )


def publish(
    spark: SparkSession, gold_folder: str, period: Period, folder: str
) -> DataFrame:
    """Rebuild all five datasets from the stored gold tables, overwriting them under `folder`.

    Returns each dataset's row_count and ride total, read back from the written tables. Ride totals
    match across datasets, except for the hotspots, which exclude low-volume cells.
    """
    gold = Gold(spark, gold_folder)
    rides = gold.rides()
    total_rides = zeroifnull(F.sum("rides"))
    booked_rides = F.max(when(col("stage_order") == 1, col("rides")))
    datasets = {
        "rides_detail": (partial(rides_detail, gold), count("*")),
        "daily_trend": (
            partial(daily_trend, rides, gold.calendar(period)),
            total_rides,
        ),
        "ride_funnel": (partial(ride_funnel, rides), booked_rides),
        "pickup_hotspots": (partial(pickup_hotspots, rides), total_rides),
        "rider_cohorts": (partial(rider_cohorts, rides), total_rides),
    }

    def publish_dataset(name: str) -> DataFrame:
        compute, ride_count_expr = datasets[name]
        table = Table(spark, f"{folder}/{name}")
        table.replace(compute(period))
        return table.read().select(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            ride_count_expr.alias("rides"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(publish_dataset, name) for name in datasets]),
    )
