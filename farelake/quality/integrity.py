"""Key uniqueness and referential integrity checks."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
    zeroifnull,
)

from farelake.operators.joins import lookup_join
from farelake.operators.sizes import broadcast_if_small
from farelake.plans.dimensions import (
    LOOKUP_DIMENSIONS,
    PROFILES,
    build_lookup_dimension,
)
from farelake.plans.star import StarSchema
from farelake.schema import LOOKUPS
from farelake.sources.reference_data import ReferenceData, unpivot_keys

_KEY_COLUMNS = ["key_column", "key_value"]


def find_orphan_keys(events: DataFrame, ref_data: ReferenceData) -> DataFrame:
    """Find event keys missing from their lookup table, with counts and first/last seen times."""
    keys = unpivot_keys(events, "ride_id", "ingest_ts")
    return (
        keys.join(
            broadcast_if_small(ref_data.by_key_column()), _KEY_COLUMNS, "left_anti"
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count("*").alias("event_count"),
            count_distinct("ride_id").alias("rides"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
    )


def audit_fan_out(events: DataFrame, ref_data: ReferenceData) -> DataFrame:
    """Find duplicate lookup keys and count the extra rows each would add when joined to events."""
    duplicate_keys = (
        ref_data.by_key_column()
        .groupBy(*_KEY_COLUMNS)
        .agg(
            count("*").alias("map_rows"), count_distinct("name").alias("distinct_names")
        )
        .filter("map_rows > 1")
    )
    event_counts = (
        unpivot_keys(events).groupBy(*_KEY_COLUMNS).agg(count("*").alias("event_count"))
    )
    return (
        duplicate_keys.join(event_counts, _KEY_COLUMNS, "left")
        .fillna(0, "event_count")
        .withColumn("extra_rows", col("event_count") * (col("map_rows") - 1))
    )


def find_name_restatements(
    rides: DataFrame, old_ref_data: ReferenceData, new_ref_data: ReferenceData
) -> DataFrame:
    """Find each ride's lookup names that a full refresh with new reference data would change."""
    old_names = old_ref_data.by_key_column().withColumnRenamed("name", "old_name")
    new_names = new_ref_data.by_key_column().withColumnRenamed("name", "new_name")
    changed_names = (
        old_names.unionByName(new_names, allowMissingColumns=True)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.min("old_name").alias("old_name"), F.min("new_name").alias("new_name"))
        .filter(~col("old_name").eqNullSafe(col("new_name")))
    )
    attribute_by_key = {lookup.key: lookup.fact_name for lookup in LOOKUPS}
    return (
        unpivot_keys(rides, "ride_id")
        .join(broadcast_if_small(changed_names), _KEY_COLUMNS)
        .withColumnRenamed("key_column", "attribute")
        .replace(attribute_by_key, subset="attribute")
        .select("ride_id", "attribute", "key_value", "old_name", "new_name")
    )


def audit_ride_uniqueness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that each table has one row per ride, reporting null and duplicate ride ID counts."""
    has_id = col("ride_id").isNotNull()
    summaries = [
        df.groupBy("ride_id")
        .count()
        .select(
            lit(name).alias("table_name"),
            zeroifnull(F.sum("count")).alias("row_count"),
            zeroifnull(F.sum(when(~has_id, col("count")))).alias("null_ride_ids"),
            count("ride_id").alias("distinct_ride_ids"),
            count_if(has_id & (col("count") > 1)).alias("repeated_ride_ids"),
        )
        for name, df in tables.items()
    ]
    is_unique = col("row_count") == col("distinct_ride_ids")
    return reduce(DataFrame.union, summaries).withColumn("is_unique", is_unique)


def audit_referential_integrity(star: StarSchema, ref_data: ReferenceData) -> DataFrame:
    """Count rides with null, matched and orphaned values for each foreign key of the fact table.

    Rides are aggregated by key value before any join, so hot or null keys cannot skew it.
    """
    dimension_keys = _get_dimension_keys(star, ref_data)
    known_keys = reduce(
        DataFrame.union,
        (
            keys.select(lit(name), keys[0].cast("string"), lit(True)).toDF(
                *_KEY_COLUMNS, "found"
            )
            for name, keys in dimension_keys.items()
        ),
    )
    rides = star.rides().select([col(name).cast("string") for name in dimension_keys])
    ride_counts = (
        rides.unpivot([], list(dimension_keys), *_KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS)
        .count()
    )
    is_null = col("key_value").isNull()
    is_orphan = ~is_null & col("found").isNull()
    outcomes = {
        "null_rides": is_null,
        "matched_rides": col("found"),
        "orphan_rides": is_orphan,
    }
    outcome_counts = (
        ride_counts.join(known_keys, _KEY_COLUMNS, "left")
        .groupBy("key_column")
        .agg(
            *(
                F.sum(when(condition, col("count"))).alias(name)
                for name, condition in outcomes.items()
            ),
            count_if(is_orphan).alias("orphan_keys"),
        )
    )
    key_names = explode(lit(list(dimension_keys))).alias("key_column")
    foreign_keys = rides.sparkSession.range(1, numPartitions=1).select(key_names)
    return foreign_keys.join(outcome_counts, "key_column", "left").fillna(0)


def _get_dimension_keys(
    star: StarSchema, ref_data: ReferenceData
) -> dict[str, DataFrame]:
    """Map each fact foreign key to a single-column DataFrame of its dimension's distinct keys."""
    dimension_keys = {
        p.key: star.current(p.tracked_only()).select(p.key) for p in PROFILES
    }
    for lookup in LOOKUPS:
        if lookup.source in LOOKUP_DIMENSIONS.values():
            dimension = build_lookup_dimension(ref_data, lookup.source)
            dimension_keys[lookup.key] = dimension.select(lookup.source.id_column)
    for name in ("booking_date_key", "pickup_date_key"):
        dimension_keys[name] = star.calendar().select("date_key")
    return dimension_keys


def summarise_calendar_usage(calendar: DataFrame, rides: DataFrame) -> DataFrame:
    """Return each calendar day with its booking and pickup counts."""
    roles = {"bookings": "booking_date_key", "pickups": "pickup_date_key"}
    ride_counts = (
        rides.unpivot([], list(roles.values()), "role", "date_key")
        .groupBy("date_key")
        .agg(*(count_if(col("role") == key).alias(name) for name, key in roles.items()))
    )
    return calendar.join(ride_counts, "date_key", "left").fillna(0, list(roles))


def build_ride_lineage(star: StarSchema, staged: DataFrame) -> DataFrame:
    """Return each fact row with counts of its dimension versions and staged source events.

    Lakehouses loaded with the same input produce the same result, regardless of batch boundaries.
    """
    count_sources = {f"{p.name}_versions": (p.key, star.versions(p)) for p in PROFILES}
    count_sources["staged_events"] = ("ride_id", staged)
    rides = lineage = star.rides()
    for name, (join_key, df) in count_sources.items():
        counts = df.groupBy(join_key).agg(count("*").alias(name))
        lineage = lookup_join(
            lineage, counts, [join_key], "ride_id", find_hot=star.hot_keys
        )
    return lineage.select(*rides.columns, *count_sources).fillna(0, list(count_sources))
