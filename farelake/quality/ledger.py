"""Per-run results for all five data quality rules."""

import json
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from farelake.quality.rules import ONE_ROW_PER_RIDE, OUTCOMES, RULES, Rule
from farelake.storage import files
from farelake.storage.loads import LoadLog

_ENTRY_SCHEMA = (
    "run_no int, rules array<struct<rule_name string, layer string, action string, "
    "checked bigint, passed bigint, failed bigint, unknown_count bigint>>"
)


@dataclass(frozen=True)
class QualityLedger:
    """Stores one small file per completed run. An interrupted run keeps its number on restart.

    Loads are committed together with their counts. Each entry sums the counts of the loads since
    the previous entry, so every count is recorded exactly once wherever a run is interrupted.
    """

    spark: SparkSession
    folder: str

    def record(self, silver: LoadLog, fact: LoadLog) -> None:
        """Record the results of the run that just updated the silver and fact tables."""
        latest_file = max(files.list_names(self.spark, self.folder), default=None)
        last_entry = (
            json.loads(files.read_text(self.spark, f"{self.folder}/{latest_file}"))
            if latest_file
            else {}
        )
        previous_stats = last_entry.get("tables", {})
        table_stats = {
            _qualified_table_name(table): _sum_load_counts(
                table, previous_stats.get(_qualified_table_name(table))
            )
            for table in (silver, fact)
        }

        run_counts = Counter(table_stats[_qualified_table_name(silver)]["totals"])
        run_counts.subtract(
            previous_stats.get(_qualified_table_name(silver), {}).get("totals", {})
        )
        rule_results = [
            _build_rule_result(rule, *(run_counts[rule.counter(x)] for x in OUTCOMES))
            for rule in RULES
        ]
        # Each load counts rows and distinct rides for its own keys, so the sums are table totals.
        row_count, ride_count = (
            table_stats[_qualified_table_name(fact)]["totals"][name]
            for name in ("rows_added", "keys_added")
        )
        rule_results.append(
            _build_rule_result(ONE_ROW_PER_RIDE, ride_count, row_count - ride_count, 0)
        )

        entry = {
            "run_no": last_entry.get("run_no", 0) + 1,
            "rules": rule_results,
            "tables": table_stats,
        }
        files.create_text(
            self.spark, f"{self.folder}/{entry['run_no']:08d}.json", json.dumps(entry)
        )

    def read(self) -> DataFrame:
        """Return one row per `run_no` and rule, without scanning ride data."""
        paths = [self.folder] if files.exists(self.spark, self.folder) else []
        entries = self.spark.read.schema(_ENTRY_SCHEMA).json(paths)
        return entries.select("run_no", inline("rules"))


def _qualified_table_name(table: LoadLog) -> str:
    """Return the table name with its generation, since a full refresh resets the counts."""
    return "/".join(table.path.split("/")[-2:])


def _sum_load_counts(table: LoadLog, previous_stats: dict | None) -> dict:
    """Incrementally sum counts over all loads. One flow writes the table, so loads sort by age."""
    load_ids = table.loads()
    totals = Counter(previous_stats["totals"] if previous_stats else {})
    for load_id in load_ids[previous_stats["loads"] if previous_stats else 0 :]:
        totals.update(table.counts(load_id))
    return {"loads": len(load_ids), "totals": totals}


def _build_rule_result(rule: Rule, passed: int, failed: int, unknown: int) -> dict:
    return {
        "rule_name": rule.name,
        "layer": rule.layer,
        "action": rule.action,
        "checked": passed + failed + unknown,
        "passed": passed,
        "failed": failed,
        "unknown_count": unknown,
    }
