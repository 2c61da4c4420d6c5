"""Reader for a directory of input tables, each a file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from farelake.schema import (
    ERASURE_REQUEST_TYPES,
    EVENT_TYPES,
    FILE_TYPES,
    REPAIR_TYPES,
    to_ddl,
)
from farelake.sources.feed import BrokerFeed, Feed, TableFeed, as_broker_records
from farelake.sources.landing import unpack_archive
from farelake.sources.reference_data import ReferenceData
from farelake.storage.parquet import stream_parquet
from farelake.storage.scratch import new_scratch_path


@dataclass(frozen=True)
class Dataset:
    """Reads the input tables with explicit schemas, as batch or streaming DataFrames."""

    spark: SparkSession
    folder: str

    def events(self) -> DataFrame:
        """Read the staged event log of ride snapshots: typed, but not validated or deduplicated."""
        return self._read("ride_events", EVENT_TYPES)

    def event_stream(self) -> DataFrame:
        """Read the event log as a stream of `ingest_seq` and the ride fields."""
        events = stream_parquet(
            self.spark, self._path("ride_events"), to_ddl(EVENT_TYPES)
        )
        return events.drop("ingest_ts")

    def messages(self) -> DataFrame:
        """Read the live feed's message table as a batch of broker records."""
        return TableFeed(self._path("ride_messages")).read(self.spark)

    def feed(self) -> Feed:
        """Return the broker feed configured on the session, falling back to the message table."""
        return BrokerFeed.from_session(self.spark) or TableFeed(
            self._path("ride_messages")
        )

    def message_stream(self) -> DataFrame:
        return self.feed().stream(self.spark)

    def ride_files(self) -> DataFrame:
        """Read the archive of bulk history files."""
        return self._read("ride_files", FILE_TYPES)

    def map_files(self) -> DataFrame:
        """Read the archive of the latest reference files."""
        return self._read("map_files", FILE_TYPES)

    def repairs(self) -> DataFrame:
        """Read corrected payloads for dead-letter messages, identified by partition and offset."""
        return as_broker_records(self._read("repaired_messages", REPAIR_TYPES))

    def erasure_requests(self) -> DataFrame:
        return self._read("erasure_requests", ERASURE_REQUEST_TYPES)

    def history_landing(self) -> str:
        """Unpack the history archive into a new landing directory and return its path."""
        return unpack_archive(
            self.ride_files(), new_scratch_path(self.spark, "history")
        )

    def map_landing(self) -> str:
        """Unpack the reference archive into a new landing directory and return its path."""
        return unpack_archive(self.map_files(), new_scratch_path(self.spark, "maps"))

    def maps(self) -> ReferenceData:
        """Return the current reference data."""
        return ReferenceData(lambda source: self._read(source.table, source.types))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, column_types: dict[str, str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(column_types)).parquet(self._path(table))
