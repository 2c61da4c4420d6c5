"""Apply row-level quality rules to a table of events and record metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit

from farelake.functions.time import seconds_between
from farelake.quality.metrics import compute_daily_rule_metrics
from farelake.quality.rules import (
    DROP_RULES,
    FARE_NOT_NEGATIVE,
    PICKUP_AFTER_BOOKING,
    RIDE_ID_PRESENT,
    Rule,
    build_rule_counters,
    is_valid,
    filter_valid,
)
from farelake.session import run_concurrently
from farelake.sources.reference_data import ReferenceData
from farelake.storage.tables import Table


@dataclass(frozen=True)
class QualityGate:
    """Writes valid events, rule violations and counts, overwriting the previous output of each."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/{name}")

    def quarantine_invalid(self, events: DataFrame) -> DataFrame:
        """Split events into `clean_events` and `quarantine`, and return the latter with reasons."""
        reasons = {
            "missing_ride_id": RIDE_ID_PRESENT.has("failed"),
            "negative_fare": FARE_NOT_NEGATIVE.has("failed"),
        }
        invalid_events = events.filter(~is_valid()).withColumns(reasons)
        return self._screen(events, DROP_RULES, "quarantine", invalid_events)

    def warn_of_early_pickups(self, events: DataFrame) -> DataFrame:
        """Write all valid events to `clean_events`, and return those with pickup before booking."""
        timestamp_columns = ["booking_timestamp", "pickup_timestamp"]
        seconds_early = seconds_between(*reversed(timestamp_columns)).alias(
            "seconds_early"
        )
        early_pickups = filter_valid(events).filter(PICKUP_AFTER_BOOKING.has("failed"))
        warnings = early_pickups.select(
            "ingest_seq", "ride_id", *timestamp_columns, seconds_early
        )
        return self._screen(events, [PICKUP_AFTER_BOOKING], "pickup_warnings", warnings)

    def publish_metrics(self, events: DataFrame, ref_data: ReferenceData) -> DataFrame:
        """Overwrite `rule_metrics` with the daily metrics for all rules, and return it."""
        self.table("rule_metrics").replace(compute_daily_rule_metrics(events, ref_data))
        return self.table("rule_metrics").read()

    def _screen(
        self,
        events: DataFrame,
        rules: Sequence[Rule],
        table_name: str,
        violations: DataFrame,
    ) -> DataFrame:
        """Write the clean events, violations (`table_name`) and counts (`<table_name>_counts`)."""
        writes = [
            partial(self._pass_on, events, rules, f"{table_name}_counts"),
            partial(self.table(table_name).replace, violations.hint("rebalance")),
        ]
        run_concurrently(self.spark, writes)
        return self.table(table_name).read()

    def _pass_on(
        self, events: DataFrame, rules: Sequence[Rule], counts_table: str
    ) -> None:
        observation = Observation()
        self.table("clean_events").replace(
            filter_valid(events.observe(observation, *build_rule_counters(rules)))
        )
        metric_columns = [
            lit(count).cast("bigint").alias(name)
            for name, count in observation.get.items()
        ]
        self.table(counts_table).replace(
            self.spark.range(1, numPartitions=1).select(metric_columns)
        )
