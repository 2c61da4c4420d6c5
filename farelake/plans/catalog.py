"""Register stored tables in the Spark catalog so SQL clients can discover and query them."""

from hashlib import sha256

from farelake.operators.revisions import REMOVED_FROM, RevisedTable
from farelake.operators.versions import IS_CURRENT
from farelake.plans.lakehouse import Lakehouse
from farelake.schema import INGEST_ORDER, quoted
from farelake.storage import files
from farelake.storage.loads import LOAD, PART, LoadLog
from farelake.storage.tables import ParquetFolder

TABLE_DESCRIPTIONS = {
    "bulk_rides_bronze": "Ride snapshots from the history files, as they came",
    "rides_streaming_bronze": "Ride snapshots from the live feed, with their broker position",
    "rides_staging": "History and live snapshots together, before any quality rule",
    "silver_obt": "Valid ride snapshots with all their reference names",
    "fact_rides": "Each ride in its latest state",
    "dim_driver": "Every version of each driver",
    "dim_passenger": "Every version of each passenger",
    "dim_vehicle": "Every version of each vehicle",
    "dim_date": "The calendar",
}
DEFAULT_DESCRIPTION = "Reference data"


def register_tables(lakehouse: Lakehouse, prefix: str = "") -> None:
    """Publish each stored table as `<prefix><layer>.<table>`, such as `gold.fact_rides`.

    Call it after each run. Every name is a view of the loads published by then, over external
    tables of the current generation. So readers switch over in one step, also after a full refresh
    or a compaction, and dropping a name never touches data.
    """
    for layer, tables in lakehouse.tables().items():
        lakehouse.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [prefix + layer]
        )
        for table in tables:
            _register_view(
                table, f"{prefix}{layer}.{table.name}", layer, lakehouse.generation()
            )


def _register_view(
    table: ParquetFolder, view_name: str, layer: str, generation: int
) -> None:
    from_clause = f"{_register_files(table, view_name)} stored"
    if isinstance(table, RevisedTable) and table.removals.parts():
        join_conditions = (
            f"stored.{column} = removed.{column}" for column in table.identity
        )
        from_clause += (
            f" ANTI JOIN {_register_files(table.removals, view_name)} removed"
            f" ON stored.{LOAD} = removed.{REMOVED_FROM} AND {' AND '.join(join_conditions)}"
        )
    view_columns = (
        quoted(col)
        for col in table.schema().names
        if col not in (INGEST_ORDER, IS_CURRENT)
    )
    table.spark.sql(
        f"CREATE OR REPLACE VIEW {view_name} COMMENT '{TABLE_DESCRIPTIONS.get(table.name, DEFAULT_DESCRIPTION)}' "
        f"TBLPROPERTIES (layer = '{layer}', generation = {generation}) "
        f"AS SELECT {', '.join(view_columns)} FROM {from_clause}"
    )


def _register_files(table: ParquetFolder, view_name: str) -> str:
    """Register the files as an external table and return a SQL relation of its published rows."""
    spark, schema = table.spark, table.stored_schema()
    path = files.qualify_path(spark, table.path)
    # A new location or schema gets a new external table, so existing ones never need altering.
    external_table = (
        f"{view_name}_{sha256((path + schema.json()).encode()).hexdigest()[:8]}"
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.folders)})" if table.folders else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.toDDL()}) USING parquet {partition_clause} "
        "LOCATION :path",
        {"path": path},
    )
    if table.folders:
        spark.sql(f"REPAIR TABLE {external_table} SYNC PARTITIONS")
    spark.catalog.refreshTable(external_table)
    if not isinstance(table, LoadLog):
        return external_table
    published_parts = ", ".join(f"'{part}'" for part in table.parts()) or "NULL"
    return f"(SELECT * FROM {external_table} WHERE {PART} IN ({published_parts}))"
