"""Parse ride snapshots from JSON, using one schema for live messages and history files.

A missing or mistyped value nulls only that field, unknown fields are ignored, and invalid JSON
yields an all-null snapshot. Invalid snapshots are not filtered here: the data quality rules drop
and count them.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    posexplode,
    size,
    try_validate_utf8,
    when,
)

from farelake.functions.json import iso_instant, with_parsed_json, enforce_string_fields
from farelake.schema import RIDE_FIELDS, RIDE_TYPES, to_ddl

_BYTE_ORDER_MARK = "\ufeff"
_JSON_OBJECT_PATTERN = r"^[\s\uFEFF]*\{"
_BLANK_PATTERN = r"^[\s\uFEFF]*$"


def message_text() -> Column:
    """Return the broker record's value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("value").cast("string"))


def decode_messages(
    messages_df: DataFrame,
    fields: Iterable[str] = RIDE_FIELDS,
    keep_raw: bool = False,
    carry: Iterable[str] = (),
) -> DataFrame:
    """Decode each broker record into a snapshot of `fields`, plus its key and Kafka metadata.

    `keep_raw` adds the raw `key` and `value` bytes and a `well_formed` flag for the value.
    Columns listed in `carry` are passed through unchanged.
    """
    fields = tuple(fields)
    parsed_df = with_parsed_json(
        messages_df,
        _enforce_string_fields(message_text(), fields),
        _wire_schema(fields),
        "_ride",
    )
    raw_columns = (
        ["key", "value", col("_ride").isNotNull().alias("well_formed")]
        if keep_raw
        else []
    )
    snapshots_df = parsed_df.select(
        col("key").cast("string").alias("event_key"),
        "_ride.*",
        "topic",
        "partition",
        "offset",
        col("timestamp").alias("kafka_timestamp"),
        *raw_columns,
        *carry,
    )
    return _convert_types(snapshots_df, fields)


def decode_files(files_df: DataFrame, fields: Iterable[str] = RIDE_FIELDS) -> DataFrame:
    """Decode each JSON object in each file into a snapshot with file_name and file_position.

    A blank file or empty array yields no rows, and a malformed file yields one all-null snapshot.
    Array elements that are not objects are skipped.
    """
    fields = tuple(fields)
    non_blank_df = files_df.filter(~col("content").rlike(_BLANK_PATTERN))
    arrays_df = with_json_elements(
        non_blank_df, _enforce_string_fields(col("content"), fields)
    )
    elements = posexplode(coalesce("elements", lit(["{}"]))).alias(
        "file_position", "text"
    )
    objects_df = arrays_df.select("file_name", elements).filter(
        col("text").startswith("{")
    )
    parsed_df = with_parsed_json(objects_df, col("text"), _wire_schema(fields), "_ride")
    return _convert_types(
        parsed_df.select("_ride.*", "file_name", "file_position"), fields
    )


def with_json_elements(files_df: DataFrame, json_text: Column) -> DataFrame:
    """Add `elements`: a file's array elements, or its single object, as JSON strings.

    `json_text` is the raw or preprocessed file content. A malformed file yields null.
    """
    without_bom = ltrim(json_text, lit(_BYTE_ORDER_MARK))
    is_object = col("content").rlike(_JSON_OBJECT_PATTERN)
    json_array = when(is_object, concat(lit("["), without_bom, lit("]"))).otherwise(
        without_bom
    )
    parsed_df = with_parsed_json(files_df, json_array, "array<string>", "elements")
    return parsed_df.withColumn(
        "elements", when(~is_object | (size("elements") == 1), col("elements"))
    )


def _enforce_string_fields(json_text: Column, fields: tuple[str, ...]) -> Column:
    return enforce_string_fields(
        json_text, (name for name in fields if RIDE_TYPES[name] == "string")
    )


def _wire_schema(fields: tuple[str, ...]) -> str:
    """Build the JSON schema. Timestamps are strings, as Spark would parse any number as one."""
    types = {name: RIDE_TYPES[name].replace("timestamp", "string") for name in fields}
    return f"struct<{to_ddl(types)}>"


def _convert_types(snapshots_df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Parse timestamps and null out numbers that overflowed a double."""
    converters = {
        "timestamp": iso_instant,
        "double": lambda x: when(F.abs(x) < math.inf, x),
    }
    fields_to_convert = (name for name in fields if RIDE_TYPES[name] in converters)
    return snapshots_df.withColumns(
        {name: converters[RIDE_TYPES[name]](col(name)) for name in fields_to_convert}
    )
