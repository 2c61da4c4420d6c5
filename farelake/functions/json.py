"""Strict JSON parsing on top of `from_json`."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_keys,
    posexplode,
    regexp_replace,
    reverse,
    size,
    substr,
    when,
)

from farelake.functions.bands import first_match

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_ISO_DATE = r"^\d{4}-\d\d-\d\d"
_ISO_TIME = _ISO_DATE + r"[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# The sentinel key is random so that a payload cannot spoof the end of its envelope.
_SENTINEL = uuid4().hex


def with_parsed_json(
    df: DataFrame, text: Column, data_type: str, output_col: str
) -> DataFrame:
    """Add `text` parsed as `data_type`, or null unless it is exactly one well-formed JSON value.

    A type mismatch in an object field nulls only that field. On its own, `from_json` ignores
    trailing content and parses malformed input as an object of nulls. To detect both, the input is
    wrapped in a single-level envelope ending in a sentinel key. The parsed envelope has exactly
    the payload key followed by the sentinel only if the input is one complete value.
    """
    wrapped_json = concat(lit('{"": '), text, lit(f', "{_SENTINEL}": null}}'))
    envelope = from_json(wrapped_json, f"map<string, {data_type}>", STRICT_JSON_OPTIONS)
    # The generator blocks predicate pushdown, so each value is parsed once no matter how often the
    # result is referenced.
    parsed = df.withColumn(output_col, explode(array(envelope)))
    is_valid = map_keys(output_col) == lit(["", _SENTINEL])
    return parsed.withColumn(output_col, when(is_valid, col(output_col)[""]))


def enforce_string_fields(text: Column, field_names: Iterable[str]) -> Column:
    """Rewrite JSON so the given fields hold only strings or null. Valid JSON stays valid.

    Spark would reformat a number in a string field (12.50 becomes 12.5) and keep a boolean, array
    or object as raw JSON. Numbers are therefore quoted verbatim, and the other types are replaced
    with null and moved to a field with an empty name.
    """
    key_pattern = rf'("(?:{"|".join(field_names)})"\s*+:\s*+)'
    quoted = regexp_replace(text, rf"{key_pattern}({_NUMBER})(?=[\s,}}])", '$1"$2"')
    return regexp_replace(quoted, key_pattern + r"(?=[tf\[{])", '$1null, "": ')


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC. Return null for any other input."""
    with_seconds = regexp_replace(text, f"({_ISO_TIME})", "$1:00")
    with_zone = (
        when(text.rlike(f"{_ISO_TIME}{_ISO_SECONDS}$"), concat(text, lit("Z")))
        .when(text.rlike(f"{_ISO_TIME}{_ISO_SECONDS}{_ISO_ZONE}$"), text)
        .when(text.rlike(f"{_ISO_TIME}$"), concat(with_seconds, lit("Z")))
        .when(text.rlike(f"{_ISO_TIME}{_ISO_ZONE}$"), with_seconds)
        .when(text.rlike(f"{_ISO_DATE}$"), concat(text, lit("T00:00:00Z")))
    )
    return with_zone.try_cast("timestamp")


def explode_fields(df: DataFrame, text: Column, *keep_cols: str) -> DataFrame:
    """Return one row of `keep_cols`, field_name and json_type per top-level JSON object field.

    Input that is not a well-formed object produces no rows. Duplicate keys use the last value.
    """
    # Values are parsed as strings, so prefix every string literal first to distinguish "1" from 1.
    prefixed_json = regexp_replace(text, _STRING_LITERAL, '"s$1"')
    parsed = with_parsed_json(df, prefixed_json, "map<string, string>", "_object")
    keys = map_keys("_object")
    fields = parsed.select(
        *keep_cols,
        when(size(array_distinct(keys)) < size(keys), reverse(keys)).alias("_back"),
        "_object",
    ).select(
        *keep_cols, "_back", posexplode("_object").alias("_position", "_name", "_value")
    )
    last_position = size("_back") - array_position("_back", col("_name"))
    value = col("_value")
    json_type = first_match(
        {
            "null": value.isNull(),
            "string": value.startswith("s"),
            "object": value.startswith("{"),
            "array": value.startswith("["),
            "boolean": value.isin("true", "false"),
            "integer": value.rlike(r"^-?\d+$"),
        },
        otherwise="number",
    )
    return fields.filter(
        col("_back").isNull() | (col("_position") == last_position)
    ).select(
        *keep_cols,
        substr("_name", lit(2)).alias("field_name"),
        json_type.alias("json_type"),
    )
