"""Latest record per key (SCD Type 1), computed in a single batch or incrementally."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from farelake.operators.joins import semi_join, anti_join
from farelake.operators.revisions import RevisedTable
from farelake.quality.validation import require_one_row_per_key
from farelake.schema import INGEST_ORDER
from farelake.session import run_concurrently
from farelake.storage.compaction import TARGET_FILE_BYTES, compact
from farelake.storage.loads import LOAD, Counts
from farelake.storage.scratch import cached, materialize

LOAD_NUMBER = "load_no"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key in the given sort order.

    Spark plans this as a window group limit that also runs before the shuffle, so even a hot key
    shuffles at most one row per input task. Unlike `max_by` over a struct, it allows unused columns
    to be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


class LatestTable(RevisedTable):
    """A table of the latest row per key, by `sequence` (nulls lowest) and then by ingest order.

    A narrow `index` stores the recency and location of each key's row, so a load can identify the
    rows it replaces without scanning the table. `feed` is the change feed of the loads that enable
    it, each tagged with its zero-based `load_no`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        sequence: str,
        partition_by: str,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, [key], partition_by, cluster_by)
        self.sequence = sequence
        self.index = self.beside("index", key)
        self.feed = self.beside("changes")

    def merge(
        self, load_id: str, source_df: DataFrame, change_feed: bool = False
    ) -> None:
        """Upsert source rows, one per key. A newer row replaces the entire stored row."""
        if self.needs(load_id):
            self.publish(load_id, self.stage_merge(load_id, source_df, change_feed))

    def stage_merge(
        self, load_id: str, source_df: DataFrame, change_feed: bool = False
    ) -> Counts:
        """Stage a merge without publishing it.

        Returns the counts of rows written, rows added and keys added.
        """
        prior_load_count = len(self.loads())
        with cached(source_df):
            if prior_load_count:
                counts = self._stage_revision(load_id, source_df)
            else:
                row_count, key_count = require_one_row_per_key(
                    self._stage_rows(load_id, source_df), self.key
                )
                counts = {
                    "rows_written": row_count,
                    "rows_added": row_count,
                    "keys_added": key_count,
                }
        if change_feed:
            self.feed.stage(
                load_id,
                self.changes(load_id).withColumn(LOAD_NUMBER, lit(prior_load_count)),
            )
        return counts

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up the stored rows for the keys in `keys_df`."""
        # Unless materialized, even a few entries are estimated at the size of the whole index,
        # which makes the join shuffle all rows.
        return self.fetch(materialize(self._held(keys_df)))

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        super().compact(file_bytes)
        compact(self.index, file_bytes, self._newest)

    def _stage_revision(self, load_id: str, source_df: DataFrame) -> Counts:
        join_keys = [self.key]
        source_recency_df = source_df.select(
            *join_keys, self._recency().alias("_offered")
        )
        is_superseded = col("_offered") > self._recency()
        with cached(
            self._held(source_df).join(source_recency_df, join_keys)
        ) as matched_df:
            upserts_df = anti_join(
                source_df, matched_df.filter(~is_superseded), join_keys
            )
            staging_tasks = [
                partial(self._stage_rows, load_id, upserts_df),
                partial(self.stage_removals, load_id, matched_df.filter(is_superseded)),
            ]
            written_df, removed_df = run_concurrently(self.spark, staging_tasks)
            retained_df = anti_join(matched_df, removed_df, [*join_keys, LOAD]).select(
                join_keys
            )
            validate = partial(
                require_one_row_per_key,
                retained_df.union(written_df.select(join_keys)),
                self.key,
            )
            checks = [validate, matched_df.count, written_df.count]
            (row_count, key_count), matched_count, written_count = run_concurrently(
                self.spark, checks
            )
        return {
            "rows_written": written_count,
            "rows_added": row_count - matched_count,
            "keys_added": key_count - matched_count,
        }

    def _stage_rows(self, load_id: str, df: DataFrame) -> DataFrame:
        index_df = df.select(self.key, self.partition_by, self.sequence, INGEST_ORDER)
        staging_tasks = [
            partial(self.stage, load_id, df),
            partial(self.index.stage, load_id, index_df),
        ]
        return run_concurrently(self.spark, staging_tasks)[0]

    def _held(self, keys_df: DataFrame) -> DataFrame:
        return self._newest(
            semi_join(self.index.rows(self.index.near(keys_df)), keys_df, [self.key])
        )

    def _newest(self, index_df: DataFrame) -> DataFrame:
        return first_per_key(index_df, [self.key], [self._recency().desc()])

    def _recency(self) -> Column:
        return struct(self.sequence, INGEST_ORDER)
