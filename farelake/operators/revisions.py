"""A merge-on-read table whose update cost is proportional to the size of the change.

Each load appends its new rows, plus tombstones for the rows it removes. Readers filter out the
tombstoned rows. Existing files are not modified until the table is compacted.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from farelake.operators.sizes import broadcast_if_small
from farelake.schema import INGEST_ORDER
from farelake.storage.compaction import TARGET_FILE_BYTES, compact
from farelake.storage.loads import LOAD, PART, LoadLog

CHANGE_TYPE = "change_type"
REMOVED_FROM = "removed_from"

# Rewrite a subdirectory, regardless of its size, once this fraction of its rows has been removed.
_STALE_FRACTION_THRESHOLD = 0.1


class RevisedTable(LoadLog):
    """A merge-on-read table. `identity` is the primary key; its first column is the lookup key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        identity: Sequence[str],
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by, cluster_by, key=identity[0])
        self.identity = list(identity)
        self.removals = self.beside("removals", self.key)

    def rows(self, predicate: Column) -> DataFrame:
        # Read data and tombstones from the same snapshot of loads. Resolve tombstones first,
        # because compaction drops them last.
        load_ids = self.loads()
        apply_tombstones = self._without_removed(load_ids, predicate)
        return apply_tombstones(self.scan(self.parts(load_ids)).filter(predicate))

    def stage_removals(self, load_id: str, outdated_df: DataFrame) -> DataFrame:
        """Stage and read back tombstones for stored rows, which must include their `LOAD`."""
        source_load = col(LOAD).alias(REMOVED_FROM)
        staged_df = self.removals.stage(
            load_id, outdated_df.select(*self.identity, *self.folders[1:], source_load)
        )
        return staged_df.withColumnRenamed(REMOVED_FROM, LOAD)

    def fetch(self, locations_df: DataFrame) -> DataFrame:
        """Fetch rows by primary key, partition and `LOAD`, pruning most others from the scan."""
        df = self.scan(self.parts()).filter(self.near(locations_df))
        if self.partition_by:
            df = df.filter(self.within(self.partitions_of(locations_df)))
        join_keys = [*self.identity, LOAD]
        matched_df = df.join(
            broadcast_if_small(locations_df.select(join_keys)), join_keys, "left_semi"
        )
        return matched_df.to(self.schema())

    def changes(self, load_id: str) -> DataFrame:
        """Return a load's changes in `diff_snapshots` format. Available until it is compacted."""
        written_df = self.read_load(load_id)
        if not self.removals.parts([load_id]):
            return written_df.select(lit("insert").alias(CHANGE_TYPE), "*")
        removed_df = self.removals.read_load(load_id).withColumnRenamed(
            REMOVED_FROM, LOAD
        )
        return diff_snapshots(
            self.fetch(removed_df), written_df, self.identity, [INGEST_ORDER]
        )

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge small files and purge removed rows, then drop their tombstones."""
        compacted_loads = compact(
            self, file_bytes, self._without_removed(self.loads()), self._worn_parts()
        )
        is_purged = col(REMOVED_FROM).isin(compacted_loads)
        stale_parts = self.removals.parts() if compacted_loads else ()
        compact(
            self.removals,
            file_bytes,
            lambda tombstones_df: tombstones_df.filter(~is_purged),
            stale_parts,
        )

    def _without_removed(
        self, load_ids: Sequence[str], predicate: Column | str = "true"
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that filters out the stored rows removed by the given loads."""
        if not (parts := self.removals.parts(load_ids)):
            return lambda df: df
        tombstones_df = self.removals.scan(parts).filter(predicate)
        removed_df = tombstones_df.select(*self.identity, col(REMOVED_FROM).alias(LOAD))
        return lambda df: df.join(
            broadcast_if_small(removed_df), removed_df.columns, "left_anti"
        )

    def _worn_parts(self) -> list[str]:
        if not self.removals.parts():
            return []
        part_by_load = self.moved()
        removed_counts = Counter()
        for load_id, count in (
            self.removals.read().groupBy(REMOVED_FROM).count().collect()
        ):
            removed_counts[part_by_load.get(load_id, load_id)] += count
        row_counts = self.scan(removed_counts).groupBy(PART).count().collect()
        return [
            part
            for part, count in row_counts
            if removed_counts[part] >= _STALE_FRACTION_THRESHOLD * count
        ]


def diff_snapshots(
    before_df: DataFrame,
    after_df: DataFrame,
    key_cols: Sequence[str],
    ignore_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the row-level changes between two snapshots of a keyed table.

    `change_type` is insert, delete, or update_preimage and update_postimage for an updated row.
    Rows that differ only in `ignore_cols` are treated as unchanged.
    """

    def to_row_images(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key_cols, struct(*after_df.columns).alias(name))

    def drop_ignored_fields(image: Column) -> Column:
        return image.dropFields(*ignore_cols) if ignore_cols else image

    old, new = col("_old"), col("_new")
    joined_df = to_row_images(before_df, "_old").join(
        to_row_images(after_df, "_new"), list(key_cols), "full"
    )
    old_change_type = when(new.isNull(), "delete").otherwise("update_preimage")
    new_change_type = when(old.isNull(), "insert").otherwise("update_postimage")
    changes = [
        struct(change_type.alias(CHANGE_TYPE), image.alias("_image"))
        for change_type, image in ((old_change_type, old), (new_change_type, new))
    ]
    return (
        joined_df.filter(~drop_ignored_fields(old).eqNullSafe(drop_ignored_fields(new)))
        .select(inline(array(*changes)))
        .filter(col("_image").isNotNull())
        .select(CHANGE_TYPE, "_image.*")
    )
