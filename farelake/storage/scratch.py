"""Materialize and cache intermediate results so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from farelake.session import storage_defaults
from farelake.storage import files


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave it unset. It then gets a temporary folder for this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="farelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back.

    This truncates lineage, freezes any values that depend on partitioning, and gives downstream
    joins accurate size statistics.
    """
    return _materialise_to_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` function for loop iterations. Its files are deleted on exit."""
    with files.temporary_folder(spark, get_scratch_root(spark)) as folder:
        yield lambda rows: _materialise_to_parquet(rows, f"{folder}/{uuid4().hex}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the rows and unpersist on exit. Lost partitions are recomputed from lineage."""
    try:
        with storage_defaults(rows.sparkSession):
            rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _materialise_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with storage_defaults(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
