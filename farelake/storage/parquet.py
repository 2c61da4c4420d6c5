"""Stream Parquet tables, and repartition single files with too few row groups for parallelism."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from farelake.storage import files

MAX_FILES_SETTING = "spark.farelake.max_files_per_trigger"


def stream_files(
    spark: SparkSession, schema: StructType | str, in_one_batch: bool = False
) -> DataStreamReader:
    """Build a stream reader. New files form one micro-batch unless `MAX_FILES_SETTING` caps it."""
    # By default Spark ignores a file that is copied in with a modification time over a week old.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if not in_one_batch and (max_files := spark.conf.get(MAX_FILES_SETTING, None)):
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream a Parquet folder or single file."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if files.is_file(spark, path):
        # The file source accepts only folders and globs, so convert the file name to a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return stream_files(spark, schema).parquet(path).to(schema)


def repartition_if_few_row_groups(
    df: DataFrame, path: str, unique_column: str
) -> DataFrame:
    """Rebalance `df` if `path` is a single file with so few row groups that most cores would idle.

    Worthwhile before expensive per-row work such as parsing or copying. Folders are never shuffled.
    """
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if (
        files.is_file(spark, path)
        and 2 * files.count_row_groups(spark, path) < parallelism
    ):
        return df.hint("rebalance", unique_column)
    return df
