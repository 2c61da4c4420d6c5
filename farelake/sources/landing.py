"""Read and populate landing folders of multi-line JSON files."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    length,
    log2,
    substr,
    substring_index,
    url_decode,
    url_encode,
)

from farelake.session import get_shuffle_partitions, storage_defaults
from farelake.storage import files
from farelake.storage.texts import write_file_per_row

# A folder or glob pattern, or a callable that lands the files on demand and returns their path.
Landing = str | Callable[[], str]

_NAMED_IN_FIRST_LINE = "_named_in_first_line"
_BYTES_PER_TASK = 128 * 1024 * 1024
# Estimated cost of opening a file, so that tiny files are also distributed across tasks.
_FILE_OPEN_COST_BYTES = 4 * 1024


def read_landing(spark: SparkSession, landing: Landing) -> DataFrame:
    """Read a folder of uncompressed UTF-8 files as one (file_name, content) row per file.

    Multi-line JSON is not splittable, so parallelism depends on the file count: land history as
    many files of up to about 100 MB each. Files are assigned to tasks by size.
    """
    folder = landing() if callable(landing) else landing
    with storage_defaults(spark):
        files_df = spark.read.load(folder, format="binaryFile")
    file_name = col("file_name")
    content = col("content").cast("string")
    if files.exists(spark, f"{folder}/{_NAMED_IN_FIRST_LINE}"):
        first_line = substring_index(content, "\n", 1)
        file_name = url_decode(first_line)
        content = substr(content, length(first_line) + 2)
    return _coalesce_by_size(files_df).select(
        file_name.alias("file_name"), content.alias("content")
    )


def unpack_archive(archive_df: DataFrame, folder: str) -> str:
    """Unpack a table of file_name and content into a new landing folder and return its path.

    Executors write one file per row, on any file system that Spark can write to. The writer
    generates the file names, so the original name is prepended to each file as a header line.
    """
    repartitioned_df = archive_df.repartition(
        get_shuffle_partitions(archive_df.sparkSession), "file_name"
    )
    with_header_df = repartitioned_df.select(
        concat_ws("\n", url_encode("file_name"), "content")
    )
    write_file_per_row(with_header_df, folder)
    files.create_text(archive_df.sparkSession, f"{folder}/{_NAMED_IN_FIRST_LINE}")
    return folder


def _coalesce_by_size(files_df: DataFrame) -> DataFrame:
    """Return file_name and content in size-bounded partitions, without a shuffle.

    Spark sorts files by descending size and `coalesce` merges equal numbers of adjacent partitions,
    which would skew all large files into one task. Each size bucket is therefore coalesced alone.
    """
    file_size = col("_metadata.file_size")
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    size_buckets = (
        files_df.select(file_size.alias("size"))
        .coalesce(parallelism)
        .groupBy(floor(log2(col("size") + _FILE_OPEN_COST_BYTES)))
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            (count("*") * (F.max("size") + _FILE_OPEN_COST_BYTES)).alias("weight"),
        )
        .collect()
    )
    size_buckets.sort(key=lambda bucket: -bucket.most)
    bytes_per_task = min(
        _BYTES_PER_TASK, sum(bucket.weight for bucket in size_buckets) / parallelism
    )
    task_counts = [math.ceil(bucket.weight / bytes_per_task) for bucket in size_buckets]
    if len(task_counts) > 1 and max(task_counts) == 1:
        # Spark runs a union in a single task if every input has only one partition.
        task_counts[0] = 2
    columns = "_metadata.file_name", "content"
    bucket_dfs = [
        files_df.filter(file_size.between(bucket.least, bucket.most))
        .select(*columns)
        .coalesce(num_tasks)
        for bucket, num_tasks in zip(size_buckets, task_counts)
    ]
    return (
        reduce(DataFrame.union, bucket_dfs) if bucket_dfs else files_df.select(*columns)
    )
