"""Shared input helpers and defaults for the built-in queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.star import DerivedStar
from farelake.quality.rules import filter_valid
from farelake.schema import LOOKUPS, Lookup
from farelake.sources.dataset import Dataset
from farelake.sources.decode import decode_messages
from farelake.sources.order import with_arrival_order, with_log_order
from farelake.storage.scratch import new_scratch_path

# Default reporting period.
START_DATE = date(2024, 11, 1)
END_DATE = date(2025, 4, 30)


def load_star(spark: SparkSession, data_dir: str, *lookups: Lookup) -> DerivedStar:
    dataset = Dataset(spark, data_dir)
    return DerivedStar(dataset.events(), dataset.maps(), lookups)


def load_rides(spark: SparkSession, data_dir: str, *lookups: Lookup) -> DataFrame:
    """Return the latest state of each ride in the event log, enriched with names from `lookups`."""
    return load_star(spark, data_dir, *lookups).rides()


def load_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid(Dataset(spark, data_dir).events())


def enrich_events(
    dataset: Dataset, events: DataFrame, lookups: Sequence[Lookup] = LOOKUPS
) -> DataFrame:
    """Return valid events (batch or streaming) with ingest order and lookup names for gold."""
    return dataset.maps().with_names(filter_valid(with_log_order(events)), lookups)


def enrich_messages(dataset: Dataset, messages: DataFrame) -> DataFrame:
    """Decode broker records (batch or streaming) and prepare them for gold like `enrich_events`."""
    return dataset.maps().with_names(
        filter_valid(with_arrival_order(decode_messages(messages)))
    )


def resolve_work_dir(spark: SparkSession, folder: str | None) -> str:
    return folder or new_scratch_path(spark, "tables")
