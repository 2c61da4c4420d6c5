"""Building blocks for streaming tables that stay exact under late and out-of-order data.

A watermark bounds state by dropping late data. These helpers keep their state in tables instead
and read only what each batch needs. Each is idempotent per load, so it is safe to retry.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from farelake.operators.joins import semi_join, anti_join
from farelake.operators.latest import first_per_key
from farelake.storage.compaction import compact
from farelake.storage.loads import LOAD, LoadLog
from farelake.storage.scratch import cached
from farelake.storage.tables import Table
from farelake.streaming.flows import FlowRunner

SIGN = "sign"

_LOADS_PER_COMPACTION = 16


@dataclass(frozen=True)
class StatefulStreamingJob:
    """A job that stores its tables and checkpoints in one folder and resumes from them."""

    spark: SparkSession
    folder: str

    @property
    def flows(self) -> FlowRunner:
        return FlowRunner(self.spark, f"{self.folder}/_flows")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", partition_by)

    def log(
        self, name: str, partition_by: str | None = None, key: str | None = None
    ) -> LoadLog:
        return LoadLog(self.spark, f"{self.folder}/{name}", partition_by, key=key)


def append_deduplicated(
    log: LoadLog, load: str, df: DataFrame, keys: Sequence[str]
) -> None:
    """Deduplicate on `keys` and append only the rows whose keys are not in an earlier load.

    The keys must determine the row's partition, as only the batch's partitions are scanned.
    """
    if not log.needs(load):
        return
    keys_cover_all_cols = {*keys, log.partition_by} >= set(df.columns)
    deduped_df = df.distinct() if keys_cover_all_cols else first_per_key(df, keys, keys)
    if not log.loads():
        log.append(load, deduped_df)
        return
    with cached(deduped_df):
        existing_df = semi_join(
            log.read(log.partitions_of(deduped_df)), deduped_df, keys
        )
        log.append(load, anti_join(deduped_df, existing_df, keys))


def compute_summary_changes(
    log: LoadLog, load: str, df: DataFrame, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return the summary before (sign -1) and after (sign 1) the load for each log key in `df`.

    `agg_exprs` must preserve their column names and be re-aggregatable. One summary per key and
    load is appended to the log. Only summaries stored near the load's keys are read, and recent
    ones are periodically compacted into one per key.
    """
    key, num_loads = log.key, len(log.loads())
    if num_loads and num_loads % _LOADS_PER_COMPACTION == 0 and log.needs(load):
        compact(
            log,
            thin=lambda log_df: log_df.groupBy(key).agg(
                *agg_exprs, F.max(LOAD).alias(LOAD)
            ),
        )
    log.append(load, df.groupBy(key).agg(*agg_exprs))
    new_df = log.read_load(load).withColumn(SIGN, lit(1))
    if log.loads() == [load]:
        return new_df
    candidate_df = log.rows(log.near(new_df) & (col(LOAD) != load)).to(log.schema())
    previous_df = semi_join(candidate_df, new_df, [key])
    signed_df = previous_df.withColumn(SIGN, explode(lit([-1, 1]))).unionByName(new_df)
    return signed_df.groupBy(key, SIGN).agg(*agg_exprs)


def merge_increments(
    table: Table,
    load: str,
    increments: DataFrame,
    keys: Sequence[str],
    totals: Sequence[Column],
    keep: str = "true",
) -> None:
    """Merge increments into an aggregate table, exactly once per load.

    The `totals` expressions must preserve their column names and be re-aggregatable. Only
    partitions with increments are rewritten, and rows that fail the `keep` filter are deleted.
    """
    if not table.needs(load):
        return
    agg_df = increments.groupBy(*keys).agg(*totals)
    if not table.exists():
        table.replace(agg_df.filter(keep), load)
        return
    with cached(agg_df):
        partitions = table.partitions_of(agg_df)
        merged_df = (
            table.read(partitions).unionByName(agg_df).groupBy(*keys).agg(*totals)
        )
        table.rewrite(load, partitions, merged_df.filter(keep))
