"""Pipeline runs that span multiple lakehouse layers."""

from pyspark.sql import DataFrame, SparkSession

from farelake.plans.lakehouse import Lakehouse, Sources
from farelake.queries.inputs import resolve_work_dir
from farelake.sources.dataset import Dataset
from farelake.sources.order import with_log_order


def lakehouse_full_run(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run the pipeline from the files and live feed to the star schema, and list the 19 tables."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse(spark, resolve_work_dir(spark, folder))
    lakehouse.run(Sources(dataset.map_landing, dataset.history_landing, dataset.feed()))
    return lakehouse.inventory()


def lakehouse_full_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build silver and the fact table, then fully refresh both with the new reference files."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse(
        spark, resolve_work_dir(spark, folder), ["fact_rides"], change_feed=False
    )
    staged_events = with_log_order(dataset.event_stream())
    lakehouse.refine(staged_events, dataset.maps())
    lakehouse.bronze.load_maps(dataset.map_landing())
    lakehouse.refine(staged_events, lakehouse.bronze.maps(), full_refresh=True)
    return lakehouse.gold.rides()


def dead_letter_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None, replays: int = 2
) -> DataFrame:
    """Run the pipeline, replay repaired dead letters, and list their effects on the fact table."""
    dataset = Dataset(spark, data_dir)
    lakehouse = Lakehouse(
        spark, resolve_work_dir(spark, folder), keep_dead_letters=True
    )
    lakehouse.run(Sources(dataset.map_landing, dataset.history_landing, dataset.feed()))
    for _ in range(replays):
        lakehouse.replay.replay(dataset.repairs())
    column_renames = {name: f"msg_{name}" for name in ("partition", "offset")}
    return lakehouse.replay.outcomes.read().withColumnsRenamed(column_renames)
