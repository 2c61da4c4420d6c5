"""Silver layer: one wide table of valid ride events enriched with reference data."""

from collections import Counter
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from farelake.quality.metrics import get_logged_rule_metrics
from farelake.quality.rules import RULES, build_rule_counters, is_valid, filter_valid
from farelake.schema import quoted
from farelake.sources.reference_data import FIRST_COPY, KEYS_KNOWN, ReferenceData
from farelake.storage.loads import Counts, LoadLog
from farelake.streaming.flows import FlowRunner, Source


def enrich(
    staged: DataFrame, ref_data: ReferenceData, observation: Observation | None = None
) -> DataFrame:
    """Return the valid events with their reference data columns appended.

    If provided, `observation` collects metrics for all quality rules from the same seven joins.
    """
    joined = ref_data.with_entries(staged)
    if observation:
        rows_written = count_if(is_valid()).alias("rows_written")
        joined = joined.observe(
            observation,
            rows_written,
            *build_rule_counters(RULES, among=col(FIRST_COPY)),
        )
    added_columns = (
        name
        for name in joined.columns
        if name not in (*staged.columns, KEYS_KNOWN, FIRST_COPY)
    )
    return filter_valid(joined).select(*staged.columns, *map(quoted, added_columns))


@dataclass(frozen=True)
class Silver:
    """Manages the silver table stored under `folder`."""

    spark: SparkSession
    folder: str

    @property
    def flows(self) -> FlowRunner:
        return FlowRunner(self.spark, f"{self.folder}/_flows")

    @property
    def rides(self) -> LoadLog:
        return LoadLog(self.spark, f"{self.folder}/silver_obt")

    def update(self, staged: Source, ref_data: ReferenceData) -> None:
        """Append the staged events that are new since the last run.

        Existing rows are not re-enriched when reference data changes. Metrics for all quality
        rules are collected during the write and committed atomically with the rows they describe.
        """
        self.flows.run("silver_obt", staged, partial(self._append, ref_data))

    def rule_outcomes(self) -> DataFrame:
        """Return cumulative metrics per quality rule across all runs, without rescanning events."""
        totals = sum(
            (Counter(self.rides.counts(load_id)) for load_id in self.rides.loads()),
            Counter(),
        )
        return get_logged_rule_metrics(self.spark, totals)

    def _append(
        self, ref_data: ReferenceData, load_id: str, staged: DataFrame
    ) -> Counts:
        observation = Observation()
        self.rides.append(
            load_id,
            self._in_stored_types(enrich(staged, ref_data, observation)),
            observation,
        )
        counts = self.rides.counts(load_id)
        return counts | {
            "rows_read": counts["checked"],
            "rows_dropped": counts["dropped"],
        }

    def _in_stored_types(self, enriched: DataFrame) -> DataFrame:
        """Cast to the stored types. New reference data may add columns but cannot change types."""
        stored_schema = self.rides.schema() if self.rides.exists() else []
        incoming_types = {
            field.name.lower(): field.dataType for field in enriched.schema
        }
        mismatched_fields = (
            f
            for f in stored_schema
            if incoming_types.get(f.name.lower(), f.dataType) != f.dataType
        )
        casts = {
            f.name: col(quoted(f.name)).try_cast(f.dataType) for f in mismatched_fields
        }
        return enriched.withColumns(casts)
