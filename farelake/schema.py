"""Schemas for ride records, input tables and reference tables."""

from collections.abc import Mapping
from dataclasses import dataclass

# The 43 fields of a ride snapshot, shared by the history files and the live feed.
RIDE_TYPES = {
    "ride_id": "string",
    "confirmation_number": "string",
    "passenger_id": "string",
    "driver_id": "string",
    "vehicle_id": "string",
    "pickup_location_id": "string",
    "dropoff_location_id": "string",
    "vehicle_type_id": "int",
    "vehicle_make_id": "int",
    "payment_method_id": "int",
    "ride_status_id": "int",
    "pickup_city_id": "int",
    "dropoff_city_id": "int",
    "cancellation_reason_id": "int",
    "passenger_name": "string",
    "passenger_email": "string",
    "passenger_phone": "string",
    "driver_name": "string",
    "driver_rating": "double",
    "driver_phone": "string",
    "driver_license": "string",
    "vehicle_model": "string",
    "vehicle_color": "string",
    "license_plate": "string",
    "pickup_address": "string",
    "pickup_latitude": "double",
    "pickup_longitude": "double",
    "dropoff_address": "string",
    "dropoff_latitude": "double",
    "dropoff_longitude": "double",
    "distance_miles": "double",
    "duration_minutes": "int",
    "booking_timestamp": "timestamp",
    "pickup_timestamp": "timestamp",
    "dropoff_timestamp": "timestamp",
    "base_fare": "double",
    "distance_fare": "double",
    "time_fare": "double",
    "surge_multiplier": "double",
    "subtotal": "double",
    "tip_amount": "double",
    "total_fare": "double",
    "rating": "double",
}
RIDE_FIELDS = tuple(RIDE_TYPES)

EVENT_TYPES = {"ingest_seq": "bigint", "ingest_ts": "timestamp", **RIDE_TYPES}

MESSAGE_TYPES = {
    "msg_offset": "bigint",
    "msg_partition": "int",
    "topic": "string",
    "msg_timestamp": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

FILE_TYPES = {"file_name": "string", "content": "string"}

REPAIR_TYPES = {
    "repair_id": "bigint",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "repaired_at": "timestamp",
    "msg_value": "binary",
}

ERASURE_REQUEST_TYPES = {
    "request_id": "bigint",
    "passenger_id": "string",
    "requested_at": "timestamp",
}

# PII fields that are cleared on a passenger erasure request.
PERSONAL_FIELDS = (
    "passenger_name",
    "passenger_email",
    "passenger_phone",
    *(
        f"{prefix}_{field}"
        for prefix in ("pickup", "dropoff")
        for field in ("address", "location_id", "latitude", "longitude")
    ),
)

# Column that orders snapshots by ingestion across all sources.
INGEST_ORDER = "ingest_order"


def quoted(name: str) -> str:
    """Quote a column name with backticks so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Render column names and types as a Spark DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


@dataclass(frozen=True)
class ReferenceMap:
    """A small reference table that maps IDs to names."""

    table: str
    id_column: str
    name_column: str

    @property
    def types(self) -> dict[str, str]:
        return {self.id_column: "bigint", self.name_column: "string"}


CITIES = ReferenceMap("map_cities", "city_id", "city")
STATUSES = ReferenceMap("map_ride_statuses", "ride_status_id", "ride_status")
PAYMENT_METHODS = ReferenceMap(
    "map_payment_methods", "payment_method_id", "payment_method"
)
REASONS = ReferenceMap(
    "map_cancellation_reasons", "cancellation_reason_id", "cancellation_reason"
)
VEHICLE_MAKES = ReferenceMap("map_vehicle_makes", "vehicle_make_id", "vehicle_make")
VEHICLE_TYPES = ReferenceMap("map_vehicle_types", "vehicle_type_id", "vehicle_type")
REFERENCE_MAPS = (
    CITIES,
    STATUSES,
    PAYMENT_METHODS,
    REASONS,
    VEHICLE_MAKES,
    VEHICLE_TYPES,
)


@dataclass(frozen=True)
class Lookup:
    """A ride's foreign key to a reference table, with its output column in silver and in gold."""

    key: str
    source: ReferenceMap
    silver_name: str
    fact_name: str


STATUS = Lookup("ride_status_id", STATUSES, "ride_status", "ride_status_name")
REASON = Lookup(
    "cancellation_reason_id", REASONS, "cancellation_reason", "cancellation_reason_name"
)
PAYMENT = Lookup(
    "payment_method_id", PAYMENT_METHODS, "payment_method", "payment_method_name"
)
VEHICLE_MAKE = Lookup("vehicle_make_id", VEHICLE_MAKES, "vehicle_make", "vehicle_make")
VEHICLE_TYPE = Lookup("vehicle_type_id", VEHICLE_TYPES, "vehicle_type", "vehicle_type")
PICKUP_CITY = Lookup("pickup_city_id", CITIES, "pickup_city_name", "pickup_city_name")
DROPOFF_CITY = Lookup(
    "dropoff_city_id", CITIES, "dropoff_city_name", "dropoff_city_name"
)
LOOKUPS = (
    STATUS,
    REASON,
    PAYMENT,
    VEHICLE_MAKE,
    VEHICLE_TYPE,
    PICKUP_CITY,
    DROPOFF_CITY,
)
