"""Passed, failed and unknown counts for each data quality rule."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from farelake.functions.numbers import percent
from farelake.functions.time import utc_date
from farelake.quality.rules import OUTCOMES, RULES, Rule
from farelake.sources.reference_data import ReferenceData


def compute_daily_rule_metrics(events: DataFrame, ref_data: ReferenceData) -> DataFrame:
    """Compute one row per ingest date and rule in a single pass over the events."""
    events_by_date = ref_data.with_keys_known(events).groupBy(
        utc_date("ingest_ts").alias("ingest_date")
    )
    return _aggregate_per_rule(events_by_date, Rule.tally)


def get_logged_rule_metrics(
    spark: SparkSession, counts: Mapping[str, int]
) -> DataFrame:
    """Return one row per rule from the totals of the counters committed with each load."""

    def get_logged_count(rule: Rule, outcome: str) -> Column:
        return lit(counts.get(rule.counter(outcome), 0)).cast("bigint")

    return _aggregate_per_rule(
        spark.range(1, numPartitions=1).groupBy(), get_logged_count
    )


def _aggregate_per_rule(
    grouped: GroupedData, count_outcome: Callable[[Rule, str], Column]
) -> DataFrame:
    results = [
        struct(
            lit(rule.name).alias("rule_name"),
            lit(rule.layer).alias("layer"),
            lit(rule.action).alias("action"),
            sum(count_outcome(rule, outcome) for outcome in OUTCOMES).alias("checked"),
            count_outcome(rule, "passed").alias("passed"),
            count_outcome(rule, "failed").alias("failed"),
            count_outcome(rule, "unknown").alias("unknown_count"),
        )
        for rule in RULES
    ]
    return (
        grouped.agg(array(*results).alias("results"))
        .select("*", inline("results"))
        .drop("results")
        .withColumn("failed_pct", percent("failed", "checked"))
    )
