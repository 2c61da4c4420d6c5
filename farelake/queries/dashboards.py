"""Dashboard datasets and related metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import dashboard, operations
from farelake.analytics.dashboard import DashboardFilters
from farelake.functions.time import Period
from farelake.plans.dimensions import CALENDAR_PERIOD, PROFILES
from farelake.plans.gold import Gold
from farelake.queries.inputs import (
    END_DATE,
    START_DATE,
    enrich_events,
    load_rides,
    load_star,
    resolve_work_dir,
)
from farelake.schema import LOOKUPS, PAYMENT, PICKUP_CITY, REASON, STATUS, VEHICLE_TYPE
from farelake.sources.dataset import Dataset

# Default filters: peak-hour rides paid by card, wallet or business account in three cities.
WINTER_COMMUTE = DashboardFilters(
    pickup_city=("Velmora", "Ostrevane", "São Verim", "Unknown"),
    payment_method_name=("Credit Card", "Wallet", "Business Account"),
    vehicle_type=("Economy", "Comfort", "Unknown"),
    time_of_day=("1 Morning peak (5-9)", "3 Evening peak (16-19)"),
)

CITY_WEEKEND_SCORECARD = """
SELECT
    coalesce(city.city_name, 'Unknown') AS pickup_city,
    day.year_month,
    day.is_weekend,
    count(*) AS rides,
    count_if(ride.is_cancelled) AS cancelled_rides,
    sum(ride.total_fare) FILTER (WHERE ride.is_completed) AS revenue,
    avg(ride.surge_multiplier) AS avg_surge
FROM fact_rides ride
JOIN dim_date day ON day.date_key = ride.booking_date_key
LEFT JOIN dim_city city ON city.city_id = ride.pickup_city_id
WHERE ride.booking_date BETWEEN :start_date AND :end_date
GROUP BY ALL
"""


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Update the gold tables, publish all five dashboard datasets, and return their summary."""
    dataset = Dataset(spark, data_dir)
    folder = resolve_work_dir(spark, folder)
    gold = Gold(spark, f"{folder}/gold")
    required_tables = [
        "fact_rides",
        "dim_date",
        *(profile.table for profile in PROFILES),
    ]
    calendar_period = CALENDAR_PERIOD.including(Period(start_date, end_date))
    gold.update(
        enrich_events(dataset, dataset.event_stream()),
        dataset.maps(),
        required_tables,
        calendar_period,
    )
    return dashboard.publish(
        spark, gold.folder, Period(start_date, end_date), f"{folder}/datasets"
    )


def city_weekend_scorecard(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
    folder: str | None = None,
) -> DataFrame:
    """Compare weekends with weekdays per city and month, using SQL over the gold tables."""
    dataset = Dataset(spark, data_dir)
    gold = Gold(spark, resolve_work_dir(spark, folder))
    required_tables = ["fact_rides", "dim_date", "dim_city"]
    calendar_period = CALENDAR_PERIOD.including(Period(start_date, end_date))
    gold.update(
        enrich_events(dataset, dataset.event_stream()),
        dataset.maps(),
        required_tables,
        calendar_period,
    )
    return gold.sql(CITY_WEEKEND_SCORECARD, start_date=start_date, end_date=end_date)


def rides_detail(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Return one wide row per ride with current profiles, driver rank, date attributes and bands."""
    return dashboard.rides_detail(
        load_star(spark, data_dir, *LOOKUPS), Period(start_date, end_date)
    )


def rides_detail_sliced(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 12, 1),
    end_date: date = date(2025, 3, 31),
    slicers: DashboardFilters = WINTER_COMMUTE,
) -> DataFrame:
    """Return ride details filtered by city, payment method, vehicle type and time of day."""
    star = load_star(spark, data_dir, *LOOKUPS)
    return dashboard.rides_detail(star, Period(start_date, end_date), slicers)


def daily_trend(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Compute rides, revenue and rates for every calendar day, with seven-day moving averages."""
    star = load_star(spark, data_dir, STATUS)
    period = Period(start_date, end_date)
    return dashboard.daily_trend(star.rides(), star.calendar(period), period)


def ride_funnel(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Count rides at each stage from booking to completion."""
    return dashboard.ride_funnel(
        load_rides(spark, data_dir, STATUS), Period(start_date, end_date)
    )


def pickup_hotspots(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Find the high-volume cells of a 14 by 10 grid that spans all pickups."""
    star = load_star(spark, data_dir, STATUS)
    period = Period(start_date, end_date)
    return dashboard.pickup_hotspots(
        star.rides_to_reuse(period, dashboard.HOTSPOT_INPUT_COLUMNS), period
    )


def rider_cohorts(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Group passengers by ride frequency and compute each cohort's share of revenue."""
    return dashboard.rider_cohorts(
        load_rides(spark, data_dir, STATUS), Period(start_date, end_date)
    )


def driver_revenue_rank(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Rank all drivers by revenue from completed rides."""
    rides = load_rides(spark, data_dir, STATUS)
    return dashboard.driver_revenue_rank(rides, Period(start_date, end_date))


def overview_kpis(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Return the overview KPIs as a single row."""
    return operations.overview_kpis(
        load_rides(spark, data_dir, STATUS), Period(start_date, end_date)
    )


def demand_heatmap(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Aggregate bookings and surge for every hour of the week."""
    return operations.demand_heatmap(
        load_rides(spark, data_dir), Period(start_date, end_date)
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures for every combination of the four filters, including subtotals."""
    rides = load_rides(spark, data_dir, STATUS, PICKUP_CITY, PAYMENT, VEHICLE_TYPE)
    return operations.slicer_cube(rides)


def ride_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, cancellations, revenue and wait time by time-of-day, distance and surge band."""
    return operations.ride_band_mix(load_rides(spark, data_dir, STATUS))


def cancellation_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city's cancellations by reason and by the ride stage reached."""
    rides = load_rides(spark, data_dir, STATUS, PICKUP_CITY, REASON)
    return operations.cancellation_reason_breakdown(rides)


def wait_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and tail wait time percentiles per city and booking hour."""
    return operations.wait_time_percentiles(load_rides(spark, data_dir))
