"""Plain Parquet tables with idempotent writes that are safe to retry after a failure.

A *load* is one named unit of input, such as a micro-batch. A table records each committed load in
a marker file and never applies it twice. Each table supports a single writer at a time. Metadata
is stored under paths prefixed with an underscore.
"""

import json
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from farelake.session import get_shuffle_partitions, run_concurrently, storage_defaults
from farelake.storage import files

Partitions = list[str | None]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ParquetFolder:
    """A Parquet directory that persists its schema, so it can be read even when empty.

    `cluster_by` sorts rows across the files of a partition, so filters on those columns can skip
    most of the data using Parquet statistics. Unless the table has a key, end it with a unique
    column so that a large partition or cluster is split into evenly sized files by many tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.cluster_by = tuple(cluster_by)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def folders(self) -> list[str]:
        """The partition columns that define the directory layout."""
        return [self.partition_by] if self.partition_by else []

    def exists(self) -> bool:
        return any(files.list_names(self.spark, f"{self.path}/_schema"))

    def declare(self, schema: StructType) -> None:
        """Merge new columns into the persisted schema. Existing columns keep their type."""
        current = self.schema() if self.exists() else StructType()
        existing_names = {name.lower() for name in current.names}
        new_fields = [
            field for field in schema if field.name.lower() not in existing_names
        ]
        merged = StructType([*current, *new_fields])
        files.create_text(
            self.spark, f"{self.path}/_schema/{len(merged):05d}.json", merged.json()
        )

    def schema(self) -> StructType:
        latest_file = max(
            files.list_names(self.spark, f"{self.path}/_schema"), default=None
        )
        if not latest_file:
            raise FileNotFoundError(f"no table has been written to {self.path} yet")
        schema_json = files.read_text(self.spark, f"{self.path}/_schema/{latest_file}")
        return StructType.fromJson(json.loads(schema_json)).toNullable()

    def stored_schema(self) -> StructType:
        """Return the physical schema (data and partition columns), including internal columns."""
        return self.schema()

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions using partition pruning."""
        df = self.stored_rows().to(self.schema())
        return df if partitions is None else df.filter(self.within(partitions))

    def stored_rows(self) -> DataFrame:
        """Read all physically stored data, including any that is hidden from readers."""
        with storage_defaults(self.spark):
            return self.spark.read.schema(self.stored_schema()).parquet(self.path)

    def restore(self, stored_rows: DataFrame) -> None:
        """Overwrite only the partitions present in `stored_rows`."""
        overwrite(self.laid_out(stored_rows), self.path, self.folders, "dynamic")

    def partitions_of(self, *dfs: DataFrame) -> Partitions:
        """Collect the distinct partition values. Tables are partitioned by day or coarser."""
        values_df = reduce(
            DataFrame.union, (df.select(self.partition_by) for df in dfs)
        )
        distinct_df = values_df.distinct().select(col(self.partition_by).cast("string"))
        return [value for (value,) in distinct_df.collect()]

    def within(self, partitions: Partitions) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        column = col(self.partition_by)
        in_list = column.cast("string").isin(
            [value for value in partitions if value is not None]
        )
        return in_list | column.isNull() if None in partitions else in_list

    def laid_out(self, rows: DataFrame, num_tasks: int | None = None) -> DataFrame:
        """Repartition and sort the rows for writing, across `num_tasks` tasks if given."""
        partition_cols = [self.partition_by] if self.partition_by else []
        sort_cols = [*partition_cols, *self.cluster_by, *self._search_order()]
        if not sort_cols:
            return rows.repartition(num_tasks) if num_tasks else rows
        if sort_cols == partition_cols and not num_tasks:
            return rows.hint("rebalance", *partition_cols)
        if self.cluster_by:
            num_tasks = num_tasks or get_shuffle_partitions(self.spark)
        # Hash the partition value, or the many tiny outlier partitions would all go to one task.
        args = [
            *([num_tasks] if num_tasks else []),
            *map(xxhash64, partition_cols),
            *sort_cols,
        ]
        return rows.repartitionByRange(*args).sortWithinPartitions(*sort_cols)

    def _search_order(self) -> list[str]:
        """Return the trailing sort columns that support lookups by key."""
        return []


class Table(ParquetFolder):
    """A table that is overwritten in full or, if partitioned, one partition at a time.

    Readable by any Parquet reader. Suitable for reference data, results and aggregates.
    """

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table without partial loads, even while a rewrite is only partly published."""
        df, pending = super().read(), self._pending()
        if pending:
            is_stale = self.within(pending["partitions"]).eqNullSafe(True)
            df = df.filter(~is_stale).unionByName(self._staged_rows())
        return df if partitions is None else df.filter(self.within(partitions))

    def replace(self, rows: DataFrame, load: str | None = None) -> None:
        """Overwrite the whole table, optionally recording the write as its initial load."""
        self._claim_folder()
        overwrite(self.laid_out(rows), self.path, self.folders, "static")
        if load:
            self._mark_taken(load)
        self.declare(rows.schema)

    def restore(self, stored_rows: DataFrame) -> None:
        if self.partition_by:
            super().restore(stored_rows)
        else:
            self.replace(stored_rows)

    def needs(self, load: str) -> bool:
        """Finish any interrupted rewrite, then return whether the load has yet to be applied."""
        if not self.exists():
            return True
        self._publish()
        return not self._has_taken(load)

    def rewrite(self, load: str, partitions: Partitions, rows: DataFrame) -> None:
        """Overwrite the given partitions with `rows`, which may be derived from this table.

        The rows are fully staged before the table is modified, so a failure at any point either
        leaves the table unchanged or leaves everything needed to finish the rewrite.
        """
        if not partitions:
            self._mark_taken(load)
            return
        overwrite(rows.filter(self.within(partitions)), self._staged, [], "static")
        intent = json.dumps({"load": load, "partitions": partitions})
        files.create_text(self.spark, f"{self._staged}/_intent.json", intent)
        self._publish()

    @property
    def _staged(self) -> str:
        return f"{self.path}/_rewrite/rows"

    def _has_taken(self, load: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_loads/{load}")

    def _mark_taken(self, load: str) -> None:
        files.create_text(self.spark, f"{self.path}/_loads/{load}")

    def _claim_folder(self) -> None:
        """Register the path as a table, refusing to overwrite pre-existing unmanaged data."""
        marker_path = f"{self.path.rpartition('/')[0]}/_tables/{self.name}"
        if not files.exists(self.spark, marker_path):
            if files.exists(self.spark, self.path):
                raise FileExistsError(
                    f"{self.path} exists, but was not written as a table"
                )
            files.create_text(self.spark, marker_path)

    def _pending(self) -> dict | None:
        """Return the load and partitions of a fully staged but unpublished rewrite, if any."""
        if not files.exists(self.spark, f"{self._staged}/_intent.json"):
            return None
        intent = json.loads(files.read_text(self.spark, f"{self._staged}/_intent.json"))
        return None if self._has_taken(intent["load"]) else intent

    def _staged_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema()).parquet(self._staged)

    def _publish(self) -> None:
        pending = self._pending()
        if not pending:
            return
        staged_df = self._staged_rows()
        self.restore(staged_df)
        # Dynamic overwrite skips partitions that receive no rows, so truncate those separately.
        empty_partitions = set(pending["partitions"]).difference(
            self.partitions_of(staged_df)
        )
        encoded_values = (
            quote(value or _NULL_PARTITION, "") for value in empty_partitions
        )
        paths = (f"{self.path}/{self.partition_by}={value}" for value in encoded_values)
        empty_df = staged_df.drop(self.partition_by).limit(0)
        run_concurrently(
            self.spark, (partial(overwrite, empty_df, p, [], "static") for p in paths)
        )
        self._mark_taken(pending["load"])


def overwrite(
    rows: DataFrame,
    path: str,
    folders: list[str],
    mode: str,
    options: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the whole path ("static") or only the partitions present in `rows` ("dynamic")."""
    with storage_defaults(rows.sparkSession):
        writer = rows.write.partitionBy(folders).option("partitionOverwriteMode", mode)
        writer.options(**options or {}).parquet(path, mode="overwrite")
