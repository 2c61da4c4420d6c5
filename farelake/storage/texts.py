"""Write large numbers of text files, one per row."""

import hashlib
from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Row

from farelake.storage import files


def write_file_per_row(df: DataFrame, folder: str) -> None:
    """Write each row of a single-column DataFrame as a newline-terminated file in a new folder.

    Duplicate values must be in the same partition. On a mounted file system, executors write the
    files directly, because there Spark's writer adds a checksum file per output file, may spawn a
    process per file to set permissions, and moves the files into place serially on the driver.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    mounted_dir = files.mounted_path(spark, folder)
    if not mounted_dir:
        df.write.option("maxRecordsPerFile", 1).text(folder)
        return

    def write_partition(rows: Iterable[Row]) -> None:
        """Write each file atomically, named by content hash so task retries are idempotent."""
        Path(mounted_dir).mkdir(parents=True, exist_ok=True)
        temp_path = Path(mounted_dir, f".{uuid4().hex}")
        digest_counts = Counter()
        for (content,) in rows:
            digest = hashlib.sha256(content).hexdigest()
            digest_counts[digest] += 1
            temp_path.write_bytes(content + b"\n")
            temp_path.replace(
                Path(mounted_dir, f"{digest}-{digest_counts[digest]}.txt")
            )

    df.select(df[0].cast("binary")).foreachPartition(write_partition)
