"""Checks that run on staged rows and fail the job before it publishes an invalid table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct, xxhash64


class ValidationError(RuntimeError):
    """Raised when a table violates a constraint that downstream consumers rely on."""


def require_none(offending: DataFrame, fault: str) -> None:
    if count := offending.count():
        raise ValidationError(f"{fault}: {count} cases")


def require_one_row_per_key(rows: DataFrame, key: str) -> tuple[int, int]:
    """Validate that `key` is unique and non-null, and return the row and distinct key counts."""
    row_count, key_count = rows.select(F.count("*"), count_distinct(key)).first()
    if row_count != key_count:
        raise ValidationError(
            f"{row_count - key_count} rows have a {key} that is null or not their own"
        )
    return row_count, key_count


def require_same_rows(expected: DataFrame, actual: DataFrame, description: str) -> None:
    """Compare DataFrames by row count and sum of row hashes, which avoids shuffling the rows."""
    checksum = F.count("*"), F.sum(xxhash64(struct("*")).cast("decimal(38, 0)"))
    expected_checksum, actual_checksum = (
        expected.select(*checksum).union(actual.select(*checksum)).collect()
    )
    if expected_checksum != actual_checksum:
        raise ValidationError(
            f"the {actual_checksum[0]} rows of {description} are not the {expected_checksum[0]} it should have"
        )
