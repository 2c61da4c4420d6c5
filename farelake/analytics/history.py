"""Point-in-time and change history queries over the SCD Type 2 dimensions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    last_day,
    lit,
    sequence,
    struct,
    trunc,
)

from farelake.functions.bands import first_match, coalesce_unknown
from farelake.functions.time import Period, utc_month
from farelake.operators.ordered import as_of_join
from farelake.operators.versions import END_AT, START_AT, get_transitions
from farelake.plans.dimensions import DRIVER, PASSENGER, PROFILES, VEHICLE, Profile
from farelake.plans.star import StarSchema

POINT_IN_TIME_ATTRIBUTES = {
    DRIVER: ("driver_name", "driver_phone", "driver_license"),
    PASSENGER: ("passenger_name", "passenger_email", "passenger_phone"),
    VEHICLE: ("vehicle_color", "license_plate"),
}


def rides_point_in_time(star: StarSchema) -> DataFrame:
    """Join each ride to its driver, passenger and vehicle versions as of the booking time."""
    rides = star.rides().select(
        "ride_id", "booking_timestamp", *(p.key for p in POINT_IN_TIME_ATTRIBUTES)
    )
    for profile, attributes in POINT_IN_TIME_ATTRIBUTES.items():
        valid_from_column = f"{profile.name}_since"
        versions = star.versions(profile.tracked_only()).select(
            profile.key,
            col(START_AT).alias(valid_from_column),
            col(END_AT).isNull().alias(f"{profile.name}_is_current"),
            *attributes,
        )
        hot_keys = star.hot_keys(profile.key)
        joined = as_of_join(
            rides, versions, hot_keys, "booking_timestamp", valid_from_column, "version"
        )
        rides = joined.select(
            *rides.columns, *(f"version.{name}" for name in versions.columns[1:])
        )
    return rides


def attribute_changes(star: StarSchema) -> DataFrame:
    """Return an audit trail with one row per tracked attribute that differs between consecutive versions."""
    return reduce(
        DataFrame.union,
        (_get_dimension_changes(star, profile.tracked_only()) for profile in PROFILES),
    )


def _get_dimension_changes(star: StarSchema, profile: Profile) -> DataFrame:
    comparisons = [
        struct(
            lit(name).alias("attribute"),
            col(f"before.{name}").cast("string").alias("old_value"),
            col(f"after.{name}").cast("string").alias("new_value"),
        )
        for name in profile.attributes
    ]
    return (
        get_transitions(star.versions(profile), profile.versioning)
        .filter("ended > 0 AND started > 0")
        .select(
            lit(profile.name).alias("dimension"),
            col(profile.key).alias("entity_id"),
            col("at").alias("changed_at"),
            inline(array(*comparisons)),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def fleet_month_end_snapshot(vehicle_versions: DataFrame, period: Period) -> DataFrame:
    """Count total, new and changed vehicles by type and make at the end of each month in the period."""
    months = sequence(
        trunc(lit(period.start), "month"), lit(period.end), expr("INTERVAL 1 MONTH")
    )
    group_columns = ["vehicle_type", "vehicle_make"]
    snapshots = (
        vehicle_versions.withColumn("month", explode(months))
        .filter(utc_month(START_AT) <= col("month"))
        .groupBy("vehicle_id", "month")
        .agg(
            F.min(START_AT).alias("first_seen"),
            F.max(struct(START_AT, *group_columns)).alias("version"),
        )
    )
    is_new = utc_month("first_seen") == col("month")
    has_changed = utc_month(f"version.{START_AT}") == col("month")
    return snapshots.groupBy(
        last_day("month").alias("month_end"),
        *(coalesce_unknown(f"version.{name}").alias(name) for name in group_columns),
    ).agg(
        count("*").alias("vehicles"),
        count_if(is_new).alias("new_vehicles"),
        count_if(has_changed & ~is_new).alias("changed_vehicles"),
    )


def with_change_reason(versions: DataFrame, profile: Profile) -> DataFrame:
    """Add `opened_by`: "first" (no previous version), "rename" (only lookup names changed) or "attributes"."""
    tracked_values = struct(*profile.tracked_only().attributes)
    closed_versions = versions.filter(col(END_AT).isNotNull())
    previous = closed_versions.select(
        profile.key, col(END_AT).alias(START_AT), tracked_values.alias("before")
    )
    reasons = {
        "first": col("before").isNull(),
        "rename": col("before") == tracked_values,
    }
    return versions.join(previous, [profile.key, START_AT], "left").select(
        *versions.columns,
        first_match(reasons, otherwise="attributes").alias("opened_by"),
    )
