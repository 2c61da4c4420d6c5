"""SCD Type 2 history of every published ride version, built solely from the fact change feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, when

from farelake.operators.joins import semi_join
from farelake.operators.latest import LOAD_NUMBER
from farelake.operators.revisions import CHANGE_TYPE, RevisedTable
from farelake.plans.fact import FACT_COLUMNS
from farelake.storage.loads import LoadLog
from farelake.streaming.state import StatefulStreamingJob

_STATE = ("from_load", CHANGE_TYPE, *FACT_COLUMNS)


class FactHistoryJob(StatefulStreamingJob):
    """A standalone job with its own checkpoint that processes each load in full, exactly once."""

    def update(self, change_feed: LoadLog) -> None:
        is_new_version = col(CHANGE_TYPE) != "update_preimage"
        self.flows.apply("fact_history", change_feed, self._extend, keep=is_new_version)

    def read(self) -> DataFrame:
        """Return one row per version, valid from `from_load` until `to_load` (null if current)."""
        return self.history().read()

    def history(self) -> RevisedTable:
        return RevisedTable(
            self.spark, f"{self.folder}/fact_history", ["ride_id", "from_load"]
        )

    def _extend(self, load: str, changes: DataFrame) -> None:
        history = self.history()
        if not history.needs(load):
            return
        change_type = when(col(CHANGE_TYPE) == "insert", "insert").otherwise("update")
        versions = changes.withColumns(
            {"from_load": col(LOAD_NUMBER), CHANGE_TYPE: change_type}
        )
        versions = versions.select(*_STATE)
        if history.loads():
            current_df = history.rows(history.near(versions)).filter("to_load IS NULL")
            superseded_df = semi_join(current_df, versions, ["ride_id"])
            history.stage_removals(load, superseded_df)
            versions = versions.union(superseded_df.select(*_STATE))
        # A ride has at most one version per fact table load.
        to_load = lead("from_load").over(
            Window.partitionBy("ride_id").orderBy("from_load")
        )
        history.append(
            load, versions.select("from_load", to_load.alias("to_load"), *_STATE[1:])
        )
