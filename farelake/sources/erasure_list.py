"""Identify passengers who requested erasure and redact their personal fields in any DataFrame."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get_json_object,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from farelake.operators.joins import lookup_join
from farelake.schema import PERSONAL_FIELDS, quoted
from farelake.storage.loads import LoadLog

# Raw dead-letter payload. It may not be valid JSON, so it cannot be redacted field by field.
_PAYLOAD_COLUMN = "value"
_PASSENGER_ID_PATTERN = r'"passenger_id"\s*:\s*("(?:[^"\\]|\\.)*+"|[-0-9][-+.0-9eE]*)'


def count_personal_values(df: DataFrame) -> Column:
    """Return the per-row count of non-null values in the personal columns present in `df`."""
    return sum(
        (col(name).isNotNull().cast("long") for name in _get_personal_columns(df)),
        lit(0),
    )


@dataclass(frozen=True)
class ErasureList:
    """Passengers with a stored erasure request, matched by exact passenger id."""

    requests: LoadLog

    def __bool__(self) -> bool:
        return bool(self.requests.loads())

    def marked(self, df: DataFrame) -> DataFrame:
        """Add an `is_listed` flag, matching on passenger_id or on the id in the raw payload."""
        if not self:
            return df.withColumn("is_listed", lit(False))
        listed_ids_df = (
            self.requests.read().select(col("passenger_id").alias("_who")).distinct()
        )
        row_hash = xxhash64(*map(quoted, df.columns))
        keyed_df = df.withColumns(
            {"_who": _extract_passenger_id(df), "_spread": row_hash}
        )
        joined_df = lookup_join(
            keyed_df,
            listed_ids_df.withColumn("_listed", lit(True)),
            ["_who"],
            "_spread",
        )
        is_listed = col("_listed").isNotNull().alias("is_listed")
        return joined_df.select(*map(quoted, df.columns), is_listed)

    def blanked(self, df: DataFrame) -> DataFrame:
        """Null out all personal fields of passengers on the erasure list."""
        if not self:
            return df
        redacted_columns = {
            name: when(~col("is_listed"), col(name))
            for name in _get_personal_columns(df)
        }
        return self.marked(df).withColumns(redacted_columns).drop("is_listed")

    def exposed(self, df: DataFrame) -> DataFrame:
        """Return rows that still contain personal data of a passenger on the erasure list."""
        return self.marked(df).filter(
            col("is_listed") & (count_personal_values(df) > 0)
        )


def _get_personal_columns(df: DataFrame) -> list[str]:
    fields = PERSONAL_FIELDS if "passenger_id" in df.columns else [_PAYLOAD_COLUMN]
    return [name for name in fields if name in df.columns]


def _extract_passenger_id(df: DataFrame) -> Column:
    if "passenger_id" in df.columns:
        return col("passenger_id")
    id_json = regexp_extract(
        col(_PAYLOAD_COLUMN).cast("string"), _PASSENGER_ID_PATTERN, 1
    )
    return get_json_object(id_json, "$")
