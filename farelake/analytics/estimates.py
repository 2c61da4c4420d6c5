"""Approximate aggregates using fixed-size sketches, for when exact results would need a large shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    to_json,
    when,
    xxhash64,
)

from farelake.analytics.measures import ride_count
from farelake.functions.time import utc_month
from farelake.operators.frequent import find_frequent_items

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 2000
_FARE_QUANTILES = {"p25_fare": 0.25, "p50_fare": 0.5, "p90_fare": 0.9, "p99_fare": 0.99}
_USER_ID_COLUMNS = {"passengers": "passenger_id", "drivers": "driver_id"}


def build_user_sketches(events: DataFrame) -> DataFrame:
    """Build separate passenger and driver HyperLogLog sketches per city and booking month."""

    def build_sketch(id_column: str) -> Column:
        # Hash the id first, because the sketch ignores empty strings.
        id_hash = when(col(id_column).isNotNull(), xxhash64(id_column))
        return hll_sketch_agg(id_hash, _SKETCH_BITS)

    return (
        events.dropna(subset=["pickup_city_id", "booking_timestamp"])
        .groupBy(
            "pickup_city_id", utc_month("booking_timestamp").alias("booking_month")
        )
        .agg(
            *(
                build_sketch(id_column).alias(name)
                for name, id_column in _USER_ID_COLUMNS.items()
            )
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct passengers and drivers per city and month, per city, per month and overall."""
    grain = lit(["city_month", "city", "month", "all"])[grouping_id().cast("int")]
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in _USER_ID_COLUMNS
    )
    return (
        sketches.cube("pickup_city_id", "booking_month")
        .agg(grain.alias("grain"), *estimates)
        .select("grain", "pickup_city_id", "booking_month", *_USER_ID_COLUMNS)
    )


def fare_quantiles(rides: DataFrame) -> DataFrame:
    """Estimate fare quantiles of completed rides per city and vehicle type, with at most 0.05% rank error."""
    quantiles = percentile_approx(
        "total_fare", list(_FARE_QUANTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        rides.filter(col("is_completed") & col("total_fare").isNotNull())
        .groupBy("pickup_city_id", "vehicle_type_id")
        .agg(
            ride_count(),
            *(quantiles[i].alias(name) for i, name in enumerate(_FARE_QUANTILES)),
        )
    )


def frequent_routes(rides: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return origin-destination pairs that account for roughly 1 / `inverse_support` of rides or more."""
    route_columns = ["pickup_location_id", "dropoff_location_id"]
    routes = find_frequent_items(
        rides.dropna(subset=route_columns),
        to_json(array(*route_columns)),
        inverse_support,
    )
    route = from_json("item", "array<string>")
    return routes.select(
        *(route[i].alias(name) for i, name in enumerate(route_columns)),
        col("estimate").alias("estimated_rides"),
        col("total").alias("total_rides"),
    )
