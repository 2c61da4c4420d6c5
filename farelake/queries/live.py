"""Streaming queries. Each call processes new data incrementally and returns the updated table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from farelake.plans.bronze import Bronze
from farelake.quality.rules import is_valid
from farelake.queries.inputs import resolve_work_dir
from farelake.sources.dataset import Dataset
from farelake.storage.loads import LoadLog
from farelake.streaming.intake import DeadLetterRouter, EventDeduplicator
from farelake.streaming.journeys import PickupMatches, RiderSessions
from farelake.streaming.ride_state import DailyRevenue, LiveFunnel, StalledRideAlerts
from farelake.streaming.windows import CityDemand, FinalHourlyBookings, SurgeMonitor


def stream_dead_letters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Dead-letter invalid messages with their raw payload and list them with the failure reason."""
    job = DeadLetterRouter(spark, resolve_work_dir(spark, folder))
    job.update(Dataset(spark, data_dir).message_stream())
    metadata_cols = (
        col(name).alias(f"msg_{name}") for name in ("partition", "offset", "timestamp")
    )
    return job.read().select(
        *metadata_cols, "reason", length("value").alias("payload_bytes")
    )


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the valid events from the live feed, deduplicating redelivered messages."""
    job = EventDeduplicator(spark, resolve_work_dir(spark, folder))
    job.update(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_city_demand_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count live bookings per city in 15-minute tumbling windows."""
    job = CityDemand(spark, resolve_work_dir(spark, folder))
    job.update(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_surge_sliding_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Aggregate surge per city in one-hour windows sliding by 15 minutes, and flag high surge."""
    job = SurgeMonitor(spark, resolve_work_dir(spark, folder))
    job.update(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_watermark_drops(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Report finalised hourly bookings alongside the late events dropped by the watermark."""
    job = FinalHourlyBookings(spark, resolve_work_dir(spark, folder))
    job.update(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_rider_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Group each rider's live bookings into sessions to measure booking attempts per journey."""
    job = RiderSessions(spark, resolve_work_dir(spark, folder))
    job.update(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_booking_pickup_match(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Match ride requests to their pickups, including requests with no pickup within an hour."""
    job = PickupMatches(spark, resolve_work_dir(spark, folder))
    job.update(Dataset(spark, data_dir).message_stream())
    return job.read()


def stream_stalled_rides(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return alerts for rides that stopped receiving events before completion or cancellation."""
    dataset = Dataset(spark, data_dir)
    job = StalledRideAlerts(spark, resolve_work_dir(spark, folder))
    job.update(dataset.message_stream(), dataset.maps())
    return job.read()


def stream_live_funnel(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a booking funnel per city, counting every stage that each ride has reached."""
    dataset = Dataset(spark, data_dir)
    job = LiveFunnel(spark, resolve_work_dir(spark, folder))
    job.update(dataset.message_stream(), dataset.maps())
    return job.read()


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain daily ride counts and revenue per city, updating them as rides change state."""
    dataset = Dataset(spark, data_dir)
    job = DailyRevenue(spark, resolve_work_dir(spark, folder))
    job.update(dataset.event_stream(), dataset.maps())
    return job.read()


def flow_progress_log(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the live feed, apply the drop rules, and return the progress log of both flows."""
    bronze = Bronze(spark, resolve_work_dir(spark, folder))
    bronze.ingest(Dataset(spark, data_dir).message_stream())
    valid_rides = LoadLog(spark, f"{bronze.folder}/valid_rides")
    bronze.flows.append(
        valid_rides.name, bronze.live_rides, valid_rides, keep=is_valid()
    )
    return bronze.flows.progress.read()
