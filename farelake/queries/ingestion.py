"""Queries that ingest files and messages into bronze and enrich events into silver."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farelake.plans.bronze import Bronze, conform_schema
from farelake.plans.silver import Silver
from farelake.queries.inputs import resolve_work_dir
from farelake.schema import REFERENCE_MAPS, RIDE_FIELDS, ReferenceMap
from farelake.sources.dataset import Dataset


def bronze_reference_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load each reference file into its own table and return all entries with inferred schemas."""
    bronze = Bronze(spark, resolve_work_dir(spark, folder))
    inferred_schemas = bronze.load_maps(Dataset(spark, data_dir).map_landing())
    maps_by_table = {source.table: source for source in REFERENCE_MAPS}
    output_schema = (
        "table_name string, entry_id bigint, entry_name string, table_schema string"
    )
    entry_dfs = [spark.createDataFrame([], output_schema).limit(0)]
    for name, types in inferred_schemas.items():
        table, source = bronze.map_table(name), maps_by_table.get(
            name, ReferenceMap(name, "_id", "_name")
        )
        table_schema = ",".join(
            f"{field}:{data_type}" for field, data_type in types.items()
        )
        entries = conform_schema(table.read(), source)
        entry_dfs.append(
            entries.select(lit(table.name), *source.types, lit(table_schema))
        )
    return reduce(DataFrame.union, entry_dfs)


def bronze_bulk_rides_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load the history files with the ride schema and return the bronze table."""
    bronze = Bronze(spark, resolve_work_dir(spark, folder))
    bronze.load_history(Dataset(spark, data_dir).history_landing())
    return bronze.bulk_rides.read().select(*RIDE_FIELDS)


def bronze_ride_stream_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append decoded live messages with their partition and offset, and return the bronze table."""
    bronze = Bronze(spark, resolve_work_dir(spark, folder))
    bronze.ingest(Dataset(spark, data_dir).message_stream())
    return bronze.live_rides.read()


def rides_staging_fan_in(
    spark: SparkSession, data_dir: str, folder: str | None = None, runs: int = 2
) -> DataFrame:
    """Load history and the live feed into one staging table. Reruns append only new messages."""
    dataset = Dataset(spark, data_dir)
    bronze = Bronze(spark, resolve_work_dir(spark, folder))
    for _ in range(runs):
        bronze.stage(dataset.history_landing, dataset.message_stream())
    return bronze.staging.read().select(*RIDE_FIELDS)


def silver_obt(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich the stream of valid events with all reference names, and return the wide table."""
    dataset = Dataset(spark, data_dir)
    silver = Silver(spark, resolve_work_dir(spark, folder))
    silver.update(dataset.event_stream(), dataset.maps())
    return silver.rides.read()
