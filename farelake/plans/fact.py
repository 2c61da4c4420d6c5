"""The ride fact table: the latest state of each ride, with lookup names and derived measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, when

from farelake.functions.rides import event_time, is_cancelled, is_completed
from farelake.functions.time import clock_minutes_between, date_key, utc_date, utc_hour
from farelake.operators.latest import first_per_key
from farelake.quality.rules import filter_valid
from farelake.schema import INGEST_ORDER, LOOKUPS, RIDE_FIELDS, STATUS, Lookup
from farelake.sources.reference_data import ReferenceData

# The 47 columns of the fact table.
FACT_COLUMNS = (
    "ride_id",
    "confirmation_number",
    "passenger_id",
    "driver_id",
    "vehicle_id",
    "vehicle_type_id",
    "vehicle_make_id",
    "payment_method_id",
    "ride_status_id",
    "cancellation_reason_id",
    "pickup_city_id",
    "dropoff_city_id",
    "booking_date_key",
    "pickup_date_key",
    "ride_status_name",
    "payment_method_name",
    "cancellation_reason_name",
    "vehicle_type",
    "vehicle_make",
    "pickup_city_name",
    "dropoff_city_name",
    "booking_timestamp",
    "pickup_timestamp",
    "dropoff_timestamp",
    "booking_date",
    "booking_hour",
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
    "distance_miles",
    "duration_minutes",
    "base_fare",
    "distance_fare",
    "time_fare",
    "subtotal",
    "tip_amount",
    "total_fare",
    "surge_multiplier",
    "rating",
    "driver_rating",
    "wait_minutes",
    "actual_ride_minutes",
    "fare_per_mile",
    "is_completed",
    "is_cancelled",
    "ride_event_ts",
)
# The enriched event columns required by `build_fact_candidates`.
FACT_INPUT_COLUMNS = (
    *(name for name in RIDE_FIELDS if name in FACT_COLUMNS),
    *(lookup.silver_name for lookup in LOOKUPS),
    INGEST_ORDER,
)


def latest_rides(
    events: DataFrame, maps: ReferenceData, lookups: Sequence[Lookup]
) -> DataFrame:
    """Return the latest valid state of each ride from the event log, bypassing the fact table.

    The result has the fact columns, with name columns limited to `lookups`, plus both location ids.
    Columns the caller does not use are pruned, so they are neither read nor shuffled.
    """
    latest_df = first_per_key(
        filter_valid(events), ["ride_id"], [event_time().desc(), desc("ingest_seq")]
    )
    enriched_df = _with_derived_columns(maps.with_names(latest_df, lookups), lookups)
    available_columns = (name for name in FACT_COLUMNS if name in enriched_df.columns)
    return enriched_df.select(
        *available_columns, "pickup_location_id", "dropoff_location_id"
    )


def build_fact_candidates(enriched_df: DataFrame) -> DataFrame:
    """Deduplicate a load of enriched events to the latest fact row per ride, with its ingest order.

    Duplicate ids in a reference map fan out events in silver; the row whose names sort first is kept.
    """
    tiebreakers = (asc_nulls_last(lookup.silver_name) for lookup in LOOKUPS)
    sort_order = [event_time().desc(), desc(INGEST_ORDER), *tiebreakers]
    latest_df = first_per_key(enriched_df, ["ride_id"], sort_order)
    return _with_derived_columns(latest_df, LOOKUPS).select(*FACT_COLUMNS, INGEST_ORDER)


def _with_derived_columns(rides_df: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    miles = col("distance_miles")
    derived_columns = {
        "booking_date": utc_date("booking_timestamp"),
        "booking_hour": utc_hour("booking_timestamp"),
        "booking_date_key": date_key(utc_date("booking_timestamp")),
        "pickup_date_key": date_key(utc_date("pickup_timestamp")),
        "wait_minutes": clock_minutes_between("booking_timestamp", "pickup_timestamp"),
        "actual_ride_minutes": clock_minutes_between(
            "pickup_timestamp", "dropoff_timestamp"
        ),
        "fare_per_mile": col("total_fare") / when(miles > 0, miles),
        "ride_event_ts": event_time(),
    }
    if STATUS in lookups:
        derived_columns["is_completed"] = is_completed(STATUS.fact_name)
        derived_columns["is_cancelled"] = is_cancelled(STATUS.fact_name)
    renamed_df = rides_df.withColumnsRenamed(
        {lookup.silver_name: lookup.fact_name for lookup in lookups}
    )
    return renamed_df.withColumns(derived_columns)
