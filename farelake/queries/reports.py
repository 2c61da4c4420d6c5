"""Reports on revenue, riders, the fleet and locations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import estimates, fleet, places, revenue, riders
from farelake.functions.time import Period
from farelake.plans.dimensions import DRIVER
from farelake.queries.inputs import (
    END_DATE,
    START_DATE,
    load_rides,
    load_star,
    load_valid_events,
    resolve_work_dir,
)
from farelake.schema import (
    DROPOFF_CITY,
    PAYMENT,
    PICKUP_CITY,
    STATUS,
    VEHICLE_MAKE,
    VEHICLE_TYPE,
)
from farelake.storage.tables import Table


def payment_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payment methods by revenue share and tipping."""
    return revenue.payment_tip_summary(load_rides(spark, data_dir, STATUS, PAYMENT))


def vehicle_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle types and makes by revenue, revenue per mile and rating."""
    return revenue.vehicle_economics(
        load_rides(spark, data_dir, STATUS, VEHICLE_TYPE, VEHICLE_MAKE)
    )


def top_drivers_per_city(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each city's highest-earning drivers with their current name and rating."""
    star = load_star(spark, data_dir, STATUS)
    return revenue.top_drivers_per_city(star.rides(), star.current(DRIVER), top)


def city_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a city origin-destination matrix of completed trips, with directional imbalance."""
    return revenue.city_flow_matrix(
        load_rides(spark, data_dir, STATUS, PICKUP_CITY, DROPOFF_CITY)
    )


def weekly_city_growth(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Compute weekly rides and revenue per city, with week-on-week growth and a running total."""
    rides = load_rides(spark, data_dir, STATUS, PICKUP_CITY)
    return revenue.weekly_city_growth(rides, Period(start_date, end_date))


def revenue_restatement(
    spark: SparkSession, data_dir: str, closed_on: date = date(2025, 3, 31)
) -> DataFrame:
    """Show how late events changed the daily figures reported at period close (`closed_on`)."""
    star = load_star(spark, data_dir, STATUS)
    return revenue.restatement(
        star.as_known_on(closed_on).rides(), star.rides(), closed_on
    )


def rider_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new riders."""
    return riders.monthly_retention(load_rides(spark, data_dir, STATUS))


def rider_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each passenger's recency, frequency, spend and cumulative revenue share."""
    return riders.lifetime_value(load_rides(spark, data_dir, STATUS))


def rolling_active_riders(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Compute exact active rider counts over rolling 1-, 7- and 28-day windows for each day."""
    return riders.rolling_active_riders(
        load_rides(spark, data_dir), Period(start_date, end_date)
    )


def rebooking_after_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rider's next booking after each cancellation to measure recovered vs lost demand."""
    return riders.rebooking_after_cancellation(load_rides(spark, data_dir, STATUS))


def linked_rider_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group passenger accounts that have ever shared a phone number or email address."""
    return riders.linked_accounts(load_valid_events(spark, data_dir))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each driver's trips into shifts and compute utilisation per shift."""
    star = load_star(spark, data_dir)
    return fleet.driver_shifts(star.rides(), star.hot_keys("driver_id"))


def driver_empty_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute idle time and deadhead miles between a driver's trips, flagging impossible travel."""
    star = load_star(spark, data_dir)
    return fleet.deadhead_legs(star.rides(), star.hot_keys("driver_id"))


def driver_overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips by the same driver that overlap in time."""
    return fleet.overlapping_rides(load_rides(spark, data_dir))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per city and day for fleet sizing."""
    return fleet.peak_concurrent_rides(load_rides(spark, data_dir))


def city_pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pickup hotspot grid over each city's bounding box."""
    return places.city_pickup_hotspots(load_rides(spark, data_dir))


def pickup_nearby_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nearby drivers who became available shortly before each booking."""
    return places.nearby_supply(load_rides(spark, data_dir))


def pickup_dense_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense pickup grid cells into contiguous demand zones of any shape."""
    return places.dense_zones(load_rides(spark, data_dir))


def location_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by where vehicles tend to accumulate, based on completed trip flows."""
    return places.location_flow_rank(load_rides(spark, data_dir, STATUS))


def approx_active_riders(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store one sketch per city and month, and use them to estimate distinct riders and drivers."""
    sketch_table = Table(spark, f"{resolve_work_dir(spark, folder)}/people_sketches")
    sketch_table.replace(
        estimates.build_user_sketches(load_valid_events(spark, data_dir))
    )
    return estimates.estimate_active_users(sketch_table.read())


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fare quantiles per city and vehicle type."""
    return estimates.fare_quantiles(load_rides(spark, data_dir, STATUS))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent routes (heavy hitters) among high-cardinality location pairs."""
    return estimates.frequent_routes(load_rides(spark, data_dir))
