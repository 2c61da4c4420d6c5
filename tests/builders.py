"""Builders for small test input tables. All people, places and vehicles are fictional."""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farelake.schema import (
    ERASURE_REQUEST_TYPES,
    EVENT_TYPES,
    FILE_TYPES,
    MESSAGE_TYPES,
    REFERENCE_MAPS,
    REPAIR_TYPES,
)

ORIGIN = datetime(2025, 3, 8, tzinfo=timezone.utc)

MAPS = {
    "map_cities": [(1, "Velmora"), (2, "Ostrevane")],
    "map_ride_statuses": [(1, "Requested"), (2, " Completed "), (3, "CANCELED")],
    "map_payment_methods": [(1, "Wallet")],
    "map_cancellation_reasons": [(1, "No show")],
    "map_vehicle_makes": [(1, "Corvanne")],
    "map_vehicle_types": [(1, "Economy")],
}
REQUESTED, COMPLETED, CANCELLED = 1, 2, 3

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def timestamp_at(minutes: float = 0, days: float = 0) -> datetime:
    return ORIGIN + timedelta(days=days, minutes=minutes)


def as_json(value, **options) -> str:
    return json.dumps(value, default=datetime.isoformat, **options)


def make_arrow_table(column_types: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Rows over several tasks, under columns such as "key string, at timestamp"."""
    column_types = dict(column.split() for column in schema.split(", "))
    table = make_arrow_table(
        column_types, (dict(zip(column_types, row, strict=True)) for row in rows)
    )
    return spark.createDataFrame(table).repartition(3)


def make_ride(ride_id: str | None, booking_minute: float | None = 0, **fields) -> dict:
    """Build a snapshot booked `booking_minute` minutes after `ORIGIN`. Omitted fields are null."""
    booked_at = None if booking_minute is None else timestamp_at(booking_minute)
    return {"ride_id": ride_id, "booking_timestamp": booked_at} | fields


def make_event_log_rows(*rides: dict) -> list[dict]:
    """Convert ride snapshots to event log rows, ingested in the given order."""
    return [
        {"ingest_seq": seq, "ingest_ts": timestamp_at(seq)} | snapshot
        for seq, snapshot in enumerate(rides)
    ]


def make_message(
    offset: int, value: dict | bytes | None, arrived: float = 0, partition: int = 0
) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "rides",
        "msg_timestamp": timestamp_at(arrived),
        "msg_value": as_json(value).encode() if isinstance(value, dict) else value,
    }


def map_files(maps: Mapping[str, list[tuple]], **extra_fields) -> dict[str, str]:
    return {
        f"{source.table}.json": as_json(
            [
                dict(zip(source.types, entry)) | extra_fields
                for entry in maps[source.table]
            ],
            indent=2,
        )
        for source in REFERENCE_MAPS
    }


def write_landing_files(folder: Path, files: Mapping[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def append_parquet_file(
    table_dir: Path, column_types: Mapping[str, str], rows: Iterable[dict]
) -> str:
    """Append the rows to a Parquet directory as one new file."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(column_types, rows), table_dir / f"{uuid4().hex}.parquet"
    )
    return str(table_dir)


@dataclass
class InputTables:
    """Test data for a directory of input tables."""

    events: list[dict] = field(default_factory=list)
    messages: list[dict] = field(default_factory=list)
    history: dict[str, str] = field(default_factory=dict)
    maps: dict[str, list[tuple]] = field(default_factory=MAPS.copy)
    new_maps: dict[str, str] = field(default_factory=lambda: map_files(MAPS))
    repairs: list[tuple] = field(default_factory=list)
    erasure_requests: list[tuple] = field(default_factory=list)

    def write(self, folder: Path) -> str:
        """Write the tables to `folder`, appending events and messages and overwriting the rest."""
        append_parquet_file(folder / "ride_events.parquet", EVENT_TYPES, self.events)
        append_parquet_file(
            folder / "ride_messages.parquet", MESSAGE_TYPES, self.messages
        )
        static_tables = {
            source.table: (source.types, self.maps[source.table])
            for source in REFERENCE_MAPS
        }
        static_tables["ride_files"] = (FILE_TYPES, self.history.items())
        static_tables["map_files"] = (FILE_TYPES, self.new_maps.items())
        static_tables["repaired_messages"] = (REPAIR_TYPES, self.repairs)
        static_tables["erasure_requests"] = (
            ERASURE_REQUEST_TYPES,
            self.erasure_requests,
        )
        for name, (column_types, rows) in static_tables.items():
            table = make_arrow_table(
                column_types, (dict(zip(column_types, row)) for row in rows)
            )
            pq.write_table(table, folder / f"{name}.parquet")
        return str(folder)
