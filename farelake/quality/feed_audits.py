"""Audits of the live feed: offset gaps, schema drift and reconciliation with the history files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from farelake.functions.bands import first_match
from farelake.functions.json import explode_fields, with_parsed_json
from farelake.functions.rides import event_time, fingerprint
from farelake.operators.ordered import Ordering, with_lag
from farelake.operators.skew import HotKeys
from farelake.schema import RIDE_FIELDS
from farelake.sources.decode import decode_messages, message_text

_MIN_TIMESTAMP_SENTINEL = -(2**62)


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each broker partition."""
    ordering = Ordering.of(messages, HotKeys.of(messages, ["partition"]), "offset")
    lag_columns = {"offset_before": col("offset"), "seen_before": col("timestamp")}
    gap_size = col("offset") - 1 - col("offset_before")
    return (
        with_lag(messages, ordering, lag_columns)
        .filter(gap_size > 0)
        .select(
            col("partition").alias("msg_partition"),
            (col("offset_before") + 1).alias("first_missing"),
            (col("offset") - 1).alias("last_missing"),
            gap_size.alias("missing_offsets"),
            "seen_before",
            col("timestamp").alias("seen_after"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List each top-level field and JSON type in the feed, and whether the field is in the schema."""
    return (
        explode_fields(messages, message_text(), "timestamp")
        .groupBy("field_name", "json_type")
        .agg(
            col("field_name").isin(*RIDE_FIELDS).alias("in_schema"),
            count("*").alias("messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def extract_rescued_values(messages: DataFrame) -> DataFrame:
    """Return non-null values lost in decoding as strings, with their partition and offset.

    `problem` is `unknown_field` or, for a type mismatch, `ill_typed`. Use these to repair rides.
    """
    decoded = decode_messages(messages, keep_raw=True)
    null_fields = array_compact(
        array(*(when(col(name).isNull(), name) for name in RIDE_FIELDS))
    )
    field_name = col("field_name")
    problem = first_match(
        {
            "unknown_field": ~field_name.isin(*RIDE_FIELDS),
            "ill_typed": array_contains("lost", field_name),
        }
    )
    position_columns = [
        col(column).alias(f"msg_{column}") for column in ("partition", "offset")
    ]
    return (
        with_parsed_json(
            decoded.withColumn("lost", null_fields),
            message_text(),
            "map<string, string>",
            "sent",
        )
        .select(
            *position_columns,
            "ride_id",
            "lost",
            explode("sent").alias("field_name", "raw_value"),
        )
        .withColumn("problem", problem)
        .dropna(subset=["raw_value", "problem"])
        .drop("lost")
    )


def reconcile_sources(history: DataFrame, live: DataFrame) -> DataFrame:
    """Report per ride which source of valid snapshots is newer, or whether the latest ones match.

    The latest snapshots all match if and only if their minimum and maximum fingerprints are
    equal, so a single aggregation is enough.
    """

    def select_snapshots(df: DataFrame, is_live: bool) -> DataFrame:
        return df.select(
            "ride_id",
            lit(is_live).alias("is_live"),
            event_time().alias("event_ts"),
            fingerprint().alias("state"),
        )

    def to_sort_key(timestamp_column: str) -> Column:
        return coalesce(unix_micros(timestamp_column), lit(_MIN_TIMESTAMP_SENTINEL))

    is_live = col("is_live")
    max_fingerprint = F.max(struct(to_sort_key("event_ts"), "state"))["state"]
    min_fingerprint = F.min(struct(-to_sort_key("event_ts"), "state"))["state"]
    rides = (
        select_snapshots(history, False)
        .union(select_snapshots(live, True))
        .groupBy("ride_id")
        .agg(
            count_if(~is_live).alias("history_rows"),
            count_if(is_live).alias("live_rows"),
            F.max(when(~is_live, col("event_ts"))).alias("history_event_ts"),
            F.max(when(is_live, col("event_ts"))).alias("live_event_ts"),
            (min_fingerprint == max_fingerprint).alias("agree"),
        )
    )
    outcome = first_match(
        {
            "history_only": col("live_rows") == 0,
            "live_only": col("history_rows") == 0,
            "live_newer": to_sort_key("live_event_ts")
            > to_sort_key("history_event_ts"),
            "history_newer": to_sort_key("live_event_ts")
            < to_sort_key("history_event_ts"),
            "same": col("agree"),
        },
        otherwise="conflict",
    )
    return rides.withColumn("outcome", outcome).drop("agree")
