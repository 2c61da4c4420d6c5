"""Audits of the staged event log: ordering, event time ties, field values and fares."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    length,
    lit,
    max_by,
    posexplode,
    rank,
    trim,
    when,
    zeroifnull,
)

from farelake.functions.numbers import aggregate_columns
from farelake.functions.rides import event_time, fingerprint, normalize_status
from farelake.functions.time import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_between,
    utc_date,
)
from farelake.operators.ordered import (
    Fold,
    Ordering,
    with_preceding_aggregate,
    with_lag,
)
from farelake.operators.skew import HotKeys
from farelake.schema import RIDE_TYPES, STATUS
from farelake.sources.reference_data import ReferenceData

FARE_TOLERANCE = 0.015

# For profiling: the value column each field type is unpivoted into, and that column's type.
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "int": "number",
    "double": "number",
    "timestamp": "instant",
}
_VALUE_COLUMN_TYPES = {"text": "string", "number": "double", "instant": "timestamp"}


def find_sequence_tie_conflicts(events: DataFrame) -> DataFrame:
    """Find rides with conflicting events at their latest event time. Ingest order breaks the tie."""
    tie_keys = ["ride_id", "ride_event_ts"]
    states = (
        events.withColumns({"ride_event_ts": event_time(), "state": fingerprint()})
        .groupBy(*tie_keys, "ride_status_id", "state")
        .agg(count("*").alias("copies"), F.max("ingest_seq").alias("ingest_seq"))
    )
    statuses = states.groupBy(*tie_keys, "ride_status_id").agg(
        count("*").alias("states"),
        *aggregate_columns(F.sum, "copies"),
        *aggregate_columns(F.max, "ingest_seq"),
    )
    recency_rank = rank().over(
        Window.partitionBy("ride_id").orderBy(desc("ride_event_ts"))
    )
    return (
        statuses.withColumn("recency", recency_rank)
        .filter("recency = 1")
        .groupBy(*tie_keys)
        .agg(
            F.sum("copies").alias("tied_events"),
            F.sum("states").alias("distinct_states"),
            count("ride_status_id").alias("distinct_statuses"),
            F.max("ingest_seq").alias("winning_ingest_seq"),
            max_by("ride_status_id", "ingest_seq").alias("winning_status_id"),
        )
        .filter("distinct_states > 1")
    )


def late_event_report(events: DataFrame) -> DataFrame:
    """Count events by ingestion lag bucket, plus out-of-order arrivals, for each ingest date."""
    event_times = events.select(
        "ride_id", "ingest_seq", "ingest_ts", event_time().alias("event_ts")
    )
    ingest_order = Ordering.of(events, HotKeys.of(events, ["ride_id"]), "ingest_seq")
    with_previous_max = with_preceding_aggregate(
        event_times, ingest_order, "newest_before", Fold.maximum(col("event_ts"))
    )
    lag = seconds_between("event_ts", "ingest_ts")
    conditions = {
        "untimed": lag.isNull(),
        "ahead": lag < 0,
        "within_5_minutes": lag.between(0, 5 * SECONDS_PER_MINUTE),
        "within_1_hour": (lag > 5 * SECONDS_PER_MINUTE) & (lag <= SECONDS_PER_HOUR),
        "within_1_day": (lag > SECONDS_PER_HOUR) & (lag <= SECONDS_PER_DAY),
        "over_1_day": lag > SECONDS_PER_DAY,
        "out_of_order": col("event_ts") < col("newest_before"),
    }
    return with_previous_max.groupBy(utc_date("ingest_ts").alias("ingest_date")).agg(
        count("*").alias("event_count"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


def summarise_status_transitions(
    events: DataFrame, ref_data: ReferenceData
) -> DataFrame:
    """Compute the count and average duration of each ride status transition, in ingest order."""
    status = coalesce(normalize_status(STATUS.silver_name), lit("unknown"))
    status_events = ref_data.with_names(events, [STATUS]).select(
        "ride_id", "ingest_seq", "ingest_ts", status.alias("to_status")
    )
    ingest_order = Ordering.of(events, HotKeys.of(events, ["ride_id"]), "ingest_seq")
    lag_columns = {"from_status": col("to_status"), "from_ts": col("ingest_ts")}
    return (
        with_lag(status_events, ingest_order, lag_columns)
        .filter(~col("from_status").eqNullSafe(col("to_status")))
        .fillna("(start)", "from_status")
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("ride_id").alias("rides"),
            (avg(seconds_between("from_ts", "ingest_ts")) / SECONDS_PER_MINUTE).alias(
                "avg_minutes"
            ),
        )
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Compute null, exact distinct and blank counts and min/max for every ride field in one scan.

    Each event is unpivoted into its 43 values, which are pre-aggregated to counts per distinct
    value before the shuffle. All statistics are derived from those counts.
    """
    stack_args = []
    for position, (name, data_type) in enumerate(RIDE_TYPES.items()):
        stack_args.append(str(position))
        for value_column, value_type in _VALUE_COLUMN_TYPES.items():
            stack_args.append(
                f"CAST({name if value_column == _VALUE_COLUMN_BY_TYPE[data_type] else 'NULL'} AS {value_type})"
            )
    stack_expr = expr(f"stack({len(RIDE_TYPES)}, {', '.join(stack_args)})")
    is_null = col("text").isNull() & col("number").isNull() & col("instant").isNull()
    statistics = (
        events.select(stack_expr.alias("field", *_VALUE_COLUMN_TYPES))
        .groupBy("field", *_VALUE_COLUMN_TYPES)
        .count()
        .groupBy("field")
        .agg(
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            F.sum(when(trim("text") == "", col("count"))).alias("blank_count"),
            F.max(length("text")).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("instant").alias("min_time"),
            F.max("instant").alias("max_time"),
        )
    )
    fields = events.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(list(RIDE_TYPES))).alias("field", "field_name")
    )
    is_text = col("field_name").isin(
        [n for n, data_type in RIDE_TYPES.items() if data_type == "string"]
    )
    return (
        fields.join(statistics, "field", "left")
        .fillna(0, ["null_count", "distinct_count"])
        .withColumn("blank_count", when(is_text, zeroifnull("blank_count")))
        .drop("field")
    )


def find_fare_mismatches(rides: DataFrame) -> DataFrame:
    """Find completed rides whose subtotal or total does not reconcile with its components."""

    def exceeds_tolerance(actual_column: str, expected_column: str) -> Column:
        return coalesce(
            F.abs(col(actual_column) - col(expected_column)) > FARE_TOLERANCE,
            lit(False),
        )

    metered_fare = col("base_fare") + col("distance_fare") + col("time_fare")
    fares = rides.filter("is_completed").select(
        "ride_id",
        "subtotal",
        (metered_fare * col("surge_multiplier")).alias("expected_subtotal"),
        "total_fare",
        (col("subtotal") + zeroifnull("tip_amount")).alias("expected_total"),
    )
    return fares.withColumns(
        {
            "subtotal_mismatch": exceeds_tolerance("subtotal", "expected_subtotal"),
            "total_mismatch": exceeds_tolerance("total_fare", "expected_total"),
        }
    ).filter("subtotal_mismatch OR total_mismatch")
