"""Update every stored copy of selected rows, as required for personal data erasure."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from farelake.operators.joins import semi_join
from farelake.storage import files, tables
from farelake.storage.scratch import materialize
from farelake.storage.tables import ParquetFolder

Transform = Callable[[DataFrame], DataFrame]


def amend(table: ParquetFolder, affected: Transform, change: Transform) -> None:
    """Rewrite the partitions that contain `affected` rows, applying `change` to all their rows.

    Includes unpublished and superseded partitions. `change` must keep every row in its partition.
    The new data is fully staged first, so retrying after an interruption loses nothing.
    """
    staging_path = f"{table.path.rpartition('/')[0]}/_amended/{table.name}"
    _restore_staged_rows(table, staging_path)
    if not table.exists():
        return
    df = table.stored_rows()
    if table.folders:
        affected_partitions_df = materialize(
            affected(df).select(table.folders).distinct()
        )
        df = semi_join(df, affected_partitions_df, table.folders)
    elif affected(df).isEmpty():
        df = df.limit(0)
    # Write even if no rows are affected, to overwrite the staged copy from an earlier amendment.
    tables.overwrite(change(df), staging_path, [], "static")
    files.create_text(table.spark, f"{staging_path}/_complete")
    _restore_staged_rows(table, staging_path)


def _restore_staged_rows(table: ParquetFolder, staging_path: str) -> None:
    spark = table.spark
    if files.exists(spark, f"{staging_path}/_complete") and not files.exists(
        spark, f"{staging_path}/_put_back"
    ):
        staged_df = spark.read.parquet(staging_path)
        if not staged_df.isEmpty():
            table.restore(staged_df)
        files.create_text(spark, f"{staging_path}/_put_back")
