"""Queries that maintain the fact and dimension tables and read their history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from farelake.analytics import history, operations
from farelake.functions.time import Period
from farelake.plans.dimensions import DRIVER, PASSENGER, VEHICLE, Profile
from farelake.plans.gold import Gold
from farelake.quality.integrity import summarise_calendar_usage
from farelake.quality.rules import VALIDITY_FIELDS, filter_valid
from farelake.queries.inputs import (
    END_DATE,
    START_DATE,
    enrich_events,
    enrich_messages,
    load_rides,
    load_star,
    resolve_work_dir,
)
from farelake.schema import LOOKUPS
from farelake.sources.dataset import Dataset
from farelake.sources.decode import decode_files, decode_messages
from farelake.sources.order import with_arrival_order, with_file_order, with_log_order
from farelake.streaming.ride_state import ChangeFeedRevenue


def fact_rides(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the event stream into the fact table, keeping the latest record for each ride."""
    dataset = Dataset(spark, data_dir)
    gold = Gold(spark, resolve_work_dir(spark, folder))
    gold.update_fact(enrich_events(dataset, dataset.event_stream()))
    return gold.rides()


def fact_clustered_layout(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write a fact snapshot clustered by booking date and city, and summarise each cluster."""
    gold = Gold(spark, resolve_work_dir(spark, folder))
    gold.write_snapshot(load_rides(spark, data_dir, *LOOKUPS))
    return operations.city_day_summary(gold.snapshot.read())


def fact_rides_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the fact table from the event log, then upsert live messages. Redelivery is a no-op."""
    dataset = Dataset(spark, data_dir)
    gold = Gold(spark, resolve_work_dir(spark, folder))
    gold.update_fact(enrich_events(dataset, dataset.event_stream()))
    for flow in ("messages", "redelivered_messages"):
        gold.update_fact(enrich_messages(dataset, dataset.message_stream()), flow)
    return gold.rides()


def fact_change_feed(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the fact table from the event log and return inserts and updates from live messages."""
    dataset = Dataset(spark, data_dir)
    gold = Gold(spark, resolve_work_dir(spark, folder), change_feed=True)
    gold.update_fact(enrich_events(dataset, dataset.event_stream()))
    gold.update_fact(enrich_messages(dataset, dataset.message_stream()), "messages")
    return gold.changes(
        *(load_id for load_id in gold.fact.loads() if load_id.startswith("messages-"))
    )


def change_feed_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain daily revenue per city from the fact change feed as events and messages load."""
    dataset = Dataset(spark, data_dir)
    gold = Gold(spark, resolve_work_dir(spark, folder), change_feed=True)
    consumer = ChangeFeedRevenue(spark, f"{gold.folder}/revenue")
    streams = {
        "events": enrich_events(dataset, dataset.event_stream()),
        "messages": enrich_messages(dataset, dataset.message_stream()),
    }
    for flow, snapshots in streams.items():
        gold.update_fact(snapshots, flow)
        consumer.update(gold.fact.feed)
    return consumer.read()


def dim_driver(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the SCD2 history of driver name, phone and licence. Rating changes add no version."""
    return _build_profile_history(spark, data_dir, folder, DRIVER)


def dim_passenger(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the SCD2 history of passenger name, email and phone."""
    return _build_profile_history(spark, data_dir, folder, PASSENGER)


def dim_vehicle(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build the SCD2 history of vehicle type, make, model, colour and plate, including renames."""
    return _build_profile_history(spark, data_dir, folder, VEHICLE)


def dim_passenger_late_merge(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build passenger history from the event log, then merge live messages and a late backfill."""
    dataset = Dataset(spark, data_dir)
    gold = Gold(spark, resolve_work_dir(spark, folder))
    fields = [
        *VALIDITY_FIELDS,
        "booking_timestamp",
        PASSENGER.key,
        *PASSENGER.attributes,
    ]
    streams = {
        "events": with_log_order(dataset.event_stream()),
        "messages": with_arrival_order(
            decode_messages(dataset.message_stream(), fields)
        ),
    }
    for flow, snapshots in streams.items():
        gold.update_history(PASSENGER, filter_valid(snapshots), flow)
    # Use a content hash in the load ID so reruns are idempotent and different files get a new load.
    archive = dataset.ride_files()
    content_hash = archive.select(F.hex(bit_xor(xxhash64(*archive.columns)))).first()[0]
    backfill = filter_valid(with_file_order(decode_files(archive, fields)))
    gold.merge_profiles(PASSENGER, f"backfill-{content_hash}", backfill)
    return gold.versions(PASSENGER)


def dim_city(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the role-playing dimension for pickup and dropoff cities, with one row per city."""
    return _load_lookup_dimension(spark, data_dir, folder, "dim_city")


def dim_payment_method(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the payment method dimension, with one row per method."""
    return _load_lookup_dimension(spark, data_dir, folder, "dim_payment_method")


def dim_ride_status(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the ride status dimension, with one row per status."""
    return _load_lookup_dimension(spark, data_dir, folder, "dim_ride_status")


def dim_cancellation_reason(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the cancellation reason dimension, with one row per reason."""
    return _load_lookup_dimension(spark, data_dir, folder, "dim_cancellation_reason")


def dim_date_usage(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the date dimension and return each date with its booking and pickup counts."""
    gold = Gold(spark, resolve_work_dir(spark, folder))
    gold.update_calendar()
    return summarise_calendar_usage(gold.calendar(), load_rides(spark, data_dir))


def rides_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to its driver, passenger and vehicle versions as of booking time."""
    return history.rides_point_in_time(load_star(spark, data_dir))


def dimension_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of every driver, passenger and vehicle attribute change."""
    return history.attribute_changes(load_star(spark, data_dir))


def fleet_month_end_snapshot(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    end_date: date = END_DATE,
) -> DataFrame:
    """Return month-end snapshots of the fleet by vehicle type and make."""
    vehicle_versions = load_star(spark, data_dir).versions(VEHICLE)
    return history.fleet_month_end_snapshot(
        vehicle_versions, Period(start_date, end_date)
    )


def _build_profile_history(
    spark: SparkSession, data_dir: str, folder: str | None, profile: Profile
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    gold = Gold(spark, resolve_work_dir(spark, folder))
    gold.update_history(
        profile, enrich_events(dataset, dataset.event_stream(), profile.lookups)
    )
    return gold.versions(profile)


def _load_lookup_dimension(
    spark: SparkSession, data_dir: str, folder: str | None, name: str
) -> DataFrame:
    gold = Gold(spark, resolve_work_dir(spark, folder))
    gold.update_lookup(name, Dataset(spark, data_dir).maps())
    return gold.table(name).read()
