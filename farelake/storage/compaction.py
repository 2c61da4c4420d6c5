"""Compact the small files that accumulate over many loads, without modifying any row.

Rows keep their load name, so flows and change feeds do not treat them as new. Superseded
subfolders are left in place because running queries may still read them.
"""

import math
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, regexp_extract

from farelake.quality.validation import require_same_rows
from farelake.storage.loads import BUCKET, PART, LoadLog

TARGET_FILE_BYTES = 128 << 20


def compact(
    log: LoadLog,
    file_bytes: int = TARGET_FILE_BYTES,
    thin: Callable[[DataFrame], DataFrame] | None = None,
    forced_parts: Collection[str] = (),
) -> list[str]:
    """Compact subfolders whose files average under half of `file_bytes`. Return the moved loads.

    `thin` filters out obsolete rows. Subfolders in `forced_parts` are rewritten regardless of
    size; if there are none, compaction is skipped unless it would reduce the file count.
    """
    candidates = [
        part
        for part in _collect_folder_stats(log)
        if part.name in forced_parts or 2 * part.bytes < part.files * file_bytes
    ]
    part_names = {part.name for part in candidates}
    part_by_load = log.moved()
    num_tasks = max(1, math.ceil(sum(part.bytes for part in candidates) / file_bytes))
    partitions = {partition for part in candidates for partition in part.partitions}
    reduces_file_count = (
        sum(part.files for part in candidates) >= len(partitions) + num_tasks
    )
    already_compacted = len(part_names) == 1 and part_names <= set(
        part_by_load.values()
    )
    if not forced_parts and (already_compacted or not reduces_file_count):
        return []

    df = log.scan(sorted(part_names))
    merged_part = log.next_merged_part()
    df = (thin(df) if thin else df).drop(PART, BUCKET)
    log.write_part(merged_part, df, num_tasks)
    require_same_rows(
        df, log.scan([merged_part]).to(df.schema.toNullable()), f"compacted {log.name}"
    )
    moved_loads = [
        load for load in log.loads() if part_by_load.get(load, load) in part_names
    ]
    log.move(moved_loads, merged_part)
    return moved_loads


def count_data_files(log: LoadLog) -> int:
    """Count the data files visible to readers."""
    return sum(part.files for part in _collect_folder_stats(log))


def list_superseded_folders(log: LoadLog) -> list[str]:
    """List subfolders that new queries no longer read. Storage lifecycle rules may delete them."""
    part_by_load = log.moved()
    next_part = log.next_merged_part()
    earlier_merges = {
        p for p in log.stored_parts() if p.startswith("merged.") and p < next_part
    }
    superseded_parts = (part_by_load.keys() | earlier_merges) - set(
        part_by_load.values()
    )
    return [
        log.folder_of(part) for part in log.stored_parts() if part in superseded_parts
    ]


def _collect_folder_stats(log: LoadLog) -> list[Row]:
    """Collect name, file count, bytes and partitions per published subfolder. Opens no data files."""
    reader = log.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([log.folder_of(part) for part in log.parts()])
    part_name, partition = (
        regexp_extract("path", f"/{PART}=([^/]+)(.*)/", group) for group in (1, 2)
    )
    return (
        files_df.groupBy(part_name.alias("name"))
        .agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            collect_set(partition).alias("partitions"),
        )
        .collect()
    )
