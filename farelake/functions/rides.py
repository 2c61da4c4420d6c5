"""Column expressions derived from ride snapshot fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lower,
    sha2,
    to_json,
    trim,
    unhex,
    when,
)

from farelake.schema import RIDE_TYPES

# Terminal ride statuses, after lowercasing and trimming spaces.
COMPLETED_STATUSES = ("completed", "complete", "finished")
CANCELLED_STATUSES = ("cancelled", "canceled")


def event_time() -> Column:
    """Return the timestamp of the latest ride stage reached, used to order a ride's snapshots."""
    return coalesce("dropoff_timestamp", "pickup_timestamp", "booking_timestamp")


def normalize_status(status_col: str) -> Column:
    return lower(trim(status_col))


def is_completed(status_col: str) -> Column:
    return normalize_status(status_col).isin(*COMPLETED_STATUSES)


def is_cancelled(status_col: str) -> Column:
    return normalize_status(status_col).isin(*CANCELLED_STATUSES)


def if_completed(measure_col: str) -> Column:
    """Return the measure for completed rides, otherwise null."""
    return when(col("is_completed"), col(measure_col))


def was_driven() -> Column:
    """Return whether dropoff is after pickup, regardless of ride status."""
    return col("dropoff_timestamp") > col("pickup_timestamp")


def fingerprint() -> Column:
    """Hash all ride fields with SHA-256, so comparing snapshots shuffles only 32 bytes of each.

    Timestamps are hashed as epoch microseconds, -0.0 equals 0.0, and null equals only null.
    """
    canonical_exprs = {"timestamp": "unix_micros({})", "double": "{} + 0D"}
    struct_fields = ", ".join(
        f"'{index}', {canonical_exprs.get(data_type, '{}').format(name)}"
        for index, (name, data_type) in enumerate(RIDE_TYPES.items())
    )
    return unhex(sha2(to_json(expr(f"named_struct({struct_fields})")), 256))
