"""Append-only tables that add one subfolder per load instead of rewriting existing data.

A load is first *staged*, invisible to readers, so that it can be validated. A commit marker then
publishes it atomically. Tables that share markers, such as a table and its change feed, expose a
load at the same instant.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from farelake.session import storage_defaults
from farelake.storage import files, tables
from farelake.storage.parquet import stream_files
from farelake.storage.tables import ParquetFolder, Partitions

# Metadata columns: a row's subfolder, the load that wrote it, and the hash bucket of its key.
PART = "log_part"
LOAD = "log_load"
BUCKET = "log_bucket"

Counts = dict[str, int]

_NUM_BUCKETS = 1 << 16
# A longer IN list would match nearly every page and slow down every query plan that contains it.
_MAX_LISTED_BUCKETS = 1024
_LOAD_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*", re.ASCII)
# Small pages let selective key lookups skip most of a row group.
_PAGE_SKIPPING_OPTIONS = {"parquet.page.row.count.limit": "2000"}


class LoadLog(ParquetFolder):
    """An append-only table. Multiple flows may append to it.

    If `key` is set, rows are sorted by its hash bucket. The `near` predicate is then pushed down
    to the Parquet reader, which skips row groups and pages that hold none of the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        key: str | None = None,
        markers: str | None = None,
    ):
        super().__init__(spark, path, partition_by, cluster_by)
        self.key = key
        self._markers = markers or f"{path}/_log/loads"
        self._moves = f"{path}/_log/moves"

    @property
    def folders(self) -> list[str]:
        return [PART, *super().folders]

    def stored_schema(self) -> StructType:
        schema = self.schema().add(LOAD, "string").add(PART, "string")
        return schema.add(BUCKET, "integer") if self.key else schema

    def beside(self, suffix: str, key: str | None = None) -> "LoadLog":
        """Return a companion table that is only staged to. This table's markers publish it."""
        return LoadLog(
            self.spark, f"{self.path}_{suffix}", key=key, markers=self._markers
        )

    def loads(self) -> list[str]:
        """Return the sorted names of the published loads."""
        return sorted(files.list_names(self.spark, self._markers))

    def needs(self, load: str) -> bool:
        return not files.exists(self.spark, f"{self._markers}/{load}")

    def arrivals(self) -> DataFrame:
        """Return a stream that emits each `load` name once, when it is published."""
        return stream_files(self.spark, "load string").json(self._markers)

    def stage(self, load: str, df: DataFrame) -> DataFrame:
        """Stage an unpublished load, overwriting any earlier attempt, and read it back."""
        if not self.needs(load):
            raise ValueError(
                f"{load} has been published in {self.name} and cannot be staged again"
            )
        self.declare(df.schema)
        self.write_part(load, df.withColumn(LOAD, lit(load)))
        return self.read_load(load)

    def publish(self, load: str, counts: Mapping[str, int] | None = None) -> None:
        """Atomically make a staged load visible to readers and record its `counts`."""
        marker = json.dumps({"load": load, "counts": dict(counts or {})})
        files.create_text(self.spark, f"{self._markers}/{load}", marker)

    def append(
        self, load: str, df: DataFrame, observation: Observation | None = None
    ) -> None:
        """Append a load idempotently, recording any counts observed during the write."""
        if self.needs(load):
            self.stage(load, df)
            self.publish(load, observation and observation.get)

    def counts(self, load: str) -> Counts:
        return json.loads(files.read_text(self.spark, f"{self._markers}/{load}"))[
            "counts"
        ]

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        partition_filter = lit(True) if partitions is None else self.within(partitions)
        return self.rows(partition_filter).to(self.schema())

    def read_load(self, *loads: str) -> DataFrame:
        """Read the rows written by the given loads."""
        return (
            self.scan(self.parts(loads))
            .filter(col(LOAD).isin(*loads))
            .to(self.schema())
        )

    def rows(self, predicate: Column) -> DataFrame:
        """Read published rows, with `LOAD`, that match a predicate such as `within` or `near`."""
        return self.scan(self.parts()).filter(predicate)

    def near(self, keys_df: DataFrame) -> Column:
        """Build a data-skipping predicate matching all keys in `keys_df`, plus bucket collisions.

        With too many buckets it matches all rows, leaving the filtering to the subsequent join.
        """
        bucket_rows = (
            keys_df.select(self._bucket()).distinct().take(_MAX_LISTED_BUCKETS + 1)
        )
        buckets = [str(bucket) for (bucket,) in bucket_rows]
        if len(buckets) > _MAX_LISTED_BUCKETS:
            return lit(True)
        return expr(f"{BUCKET} IN ({', '.join(buckets)})") if buckets else lit(False)

    def parts(self, loads: Iterable[str] | None = None) -> list[str]:
        """List the subfolders that contain the given loads (default: all published loads)."""
        part_by_load = self.moved()
        requested_parts = {
            part_by_load.get(load, load)
            for load in (self.loads() if loads is None else loads)
        }
        return [part for part in self.stored_parts() if part in requested_parts]

    def stored_parts(self) -> list[str]:
        """List all subfolders, including those unpublished or superseded by compaction."""
        names = (
            name.partition(f"{PART}=")[2]
            for name in files.list_names(self.spark, self.path)
        )
        return sorted(filter(None, names))

    def folder_of(self, part: str) -> str:
        if not _LOAD_NAME_PATTERN.fullmatch(part):
            raise ValueError(
                f"{part!r} cannot name a load: use letters, digits, '.', '_' and '-'"
            )
        return f"{self.path}/{PART}={part}"

    def scan(self, parts: Iterable[str]) -> DataFrame:
        """Read all rows in the given subfolders using the stored schema."""
        reader = self.spark.read.schema(self.stored_schema()).option(
            "basePath", self.path
        )
        with storage_defaults(self.spark):
            return reader.parquet(*map(self.folder_of, parts))

    def write_part(
        self, part: str, df: DataFrame, num_tasks: int | None = None
    ) -> None:
        """Write `df`, which must include `LOAD`, to a subfolder not yet visible to readers."""
        if self.key:
            df = df.withColumn(BUCKET, self._bucket())
        df = self.laid_out(df.drop(PART), num_tasks)
        options = _PAGE_SKIPPING_OPTIONS if self.key else {}
        tables.overwrite(df, self.folder_of(part), self.folders[1:], "static", options)

    def moved(self) -> dict[str, str]:
        """Return a mapping from each compacted load to its current subfolder."""
        latest_manifest = max(files.list_names(self.spark, self._moves), default=None)
        return (
            json.loads(files.read_text(self.spark, f"{self._moves}/{latest_manifest}"))
            if latest_manifest
            else {}
        )

    def next_merged_part(self) -> str:
        return f"merged.{len(list(files.list_names(self.spark, self._moves))):06d}"

    def move(self, loads: Iterable[str], part: str) -> None:
        """Redirect reads of `loads` to `part`, the subfolder returned by `next_merged_part`."""
        part_by_load = self.moved() | dict.fromkeys(loads, part)
        files.create_text(self.spark, f"{self._moves}/{part}", json.dumps(part_by_load))

    def _search_order(self) -> list[str]:
        return [BUCKET, self.key] if self.key else []

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), lit(_NUM_BUCKETS)).cast("int")
