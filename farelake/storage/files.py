"""Inspect paths and write small marker files through Spark's Hadoop FileSystem API."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# A file and its checksum are renamed separately, so concurrent flows must not race on a path.
_naming_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if the path does not use the `file` scheme."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` and delete it on exit."""
    path = f"{parent}/scratch-{uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def count_row_groups(spark: SparkSession, parquet_file: str) -> int:
    """Count the row groups in a file, which is the upper bound on its read parallelism."""
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader_class.readFooter(
        spark._jsc.hadoopConfiguration(), _get_fs_and_path(spark, parquet_file)[1]
    )
    return footer.getBlocks().size()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """List non-hidden entry names in arbitrary order. A missing folder yields nothing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a text file unless it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        return
    _, temp_path = _get_fs_and_path(spark, f"{path.rpartition('/')[0]}/.{uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    with _naming_lock:
        if not fs.exists(hadoop_path) and not fs.rename(temp_path, hadoop_path):
            raise OSError(f"could not create {path}")
