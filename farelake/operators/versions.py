"""Full history per key (SCD Type 2), computed in a single batch or incrementally.

The input is *observations*: a key, an `effective_ts`, the attribute values and an ingest order.
A *version* is a run of consecutive observations with equal tracked attributes. It is valid from
`__START_AT` (inclusive) to `__END_AT` (exclusive), which is null for the current version.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lag,
    last,
    lead,
    lit,
    stack,
    struct,
    when,
)

from farelake.operators.joins import lookup_join, anti_join
from farelake.operators.latest import first_per_key
from farelake.operators.ordered import Ordering
from farelake.operators.revisions import RevisedTable
from farelake.operators.skew import HotKeys
from farelake.quality.validation import require_none
from farelake.schema import INGEST_ORDER
from farelake.session import run_concurrently
from farelake.storage.compaction import TARGET_FILE_BYTES, compact
from farelake.storage.loads import LOAD
from farelake.storage.scratch import cached

EFFECTIVE_TS = "effective_ts"
START_AT = "__START_AT"
END_AT = "__END_AT"
IS_CURRENT = "is_current"


@dataclass(frozen=True)
class VersioningSpec:
    """The key and attribute columns of an SCD Type 2 table.

    A change to a `tracked` column starts a new version; `untracked` columns take their last value.
    """

    key: str
    tracked: tuple[str, ...]
    untracked: tuple[str, ...] = ()

    @property
    def observed(self) -> list[str]:
        return [self.key, *self.tracked, *self.untracked, EFFECTIVE_TS, INGEST_ORDER]

    def state(self) -> Column:
        return struct(*self.tracked)

    def precedence(self) -> list[Column]:
        """Return the tiebreakers for equal timestamps: latest ingested, then lowest values."""
        return [
            desc(INGEST_ORDER),
            *map(asc_nulls_last, (*self.tracked, *self.untracked)),
        ]


def build_versions(
    observations_df: DataFrame, spec: VersioningSpec, hot_keys: HotKeys
) -> DataFrame:
    """Build one row per version, with its last observation's `effective_ts` and untracked values.

    Hot keys are processed in chunks, so no single task handles their entire history.
    """
    return _collapse_into_versions(
        _deduplicate_observations(observations_df, spec), spec, hot_keys
    )


def get_current_state(observations_df: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Return the attributes of each key's current version without building its history."""
    return first_per_key(
        observations_df, [spec.key], [desc(EFFECTIVE_TS), *spec.precedence()]
    )


def get_transitions(versions_df: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Count the versions that `ended` and `started` per key and timestamp `at`.

    Their states are returned as `before` and `after`, and current versions end at null. Adjacent
    versions are grouped on their shared timestamp, which avoids sorting or grouping by key alone.
    """
    is_end = col("_ends")
    endpoints = stack(lit(2), START_AT, lit(False), END_AT, lit(True)).alias(
        "at", "_ends"
    )
    return (
        versions_df.select("*", endpoints)
        .groupBy(spec.key, "at")
        .agg(
            count_if(is_end).alias("ended"),
            count_if(~is_end).alias("started"),
            F.max(when(is_end, spec.state())).alias("before"),
            F.max(when(~is_end, spec.state())).alias("after"),
            F.max(when(is_end, col(START_AT))).alias("before_since"),
        )
    )


def find_invalid_transitions(versions_df: DataFrame, spec: VersioningSpec) -> DataFrame:
    """Return transitions with a gap, an overlap, a zero-length version or an unchanged state.

    If there are none, each key's history is contiguous and ends in exactly one current version.
    """
    return get_transitions(versions_df, spec).filter(
        "ended > 1 OR started != int(at IS NOT NULL) OR before_since >= at OR before = after"
    )


def require_valid_history(versions_df: DataFrame, spec: VersioningSpec) -> None:
    require_none(
        find_invalid_transitions(versions_df, spec),
        f"the versions by {spec.key} fail to join up",
    )


class VersionedTable(RevisedTable):
    """An SCD Type 2 table, with an observation log for splitting versions on late-arriving data.

    Each load prunes its scan by its own keys, writes only the versions it changes, and validates
    the histories of those keys before publishing.
    """

    def __init__(self, spark: SparkSession, path: str, spec: VersioningSpec):
        super().__init__(spark, path, [spec.key, START_AT], partition_by=IS_CURRENT)
        self.spec = spec
        self.observations = self.beside("observations", spec.key)

    def current(self) -> DataFrame:
        return self.read(["true"])

    def merge(self, load_id: str, observations_df: DataFrame) -> None:
        """Merge observations so the table matches `build_versions` over all loads so far."""
        if not self.needs(load_id):
            return
        incoming_df = self.observations.stage(
            load_id, _deduplicate_observations(observations_df, self.spec)
        )
        if self.loads():
            key_filter = self.near(incoming_df)
            with (
                cached(self._spans(incoming_df)) as ranges_df,
                cached(self._reached(self.rows(key_filter), ranges_df)) as affected_df,
            ):
                self._revise(
                    load_id,
                    affected_df,
                    incoming_df.unionByName(self._evidence(affected_df, key_filter)),
                )
        else:
            require_valid_history(
                self.stage(load_id, self._build(incoming_df)), self.spec
            )
        self.publish(load_id)

    def reunite(self, load_id: str, keys_df: DataFrame) -> None:
        """Merge adjacent versions of the given keys that became equal after values were erased."""
        if self.needs(load_id):
            distinct_keys_df = keys_df.select(self.key).distinct()
            with cached(
                lookup_join(
                    self.rows(self.near(distinct_keys_df)),
                    distinct_keys_df,
                    [self.key],
                    START_AT,
                    "inner",
                )
            ) as existing_df:
                self._revise(
                    load_id,
                    existing_df,
                    _get_boundary_observations(existing_df, self.spec),
                )
            self.publish(load_id)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> None:
        super().compact(file_bytes)
        compact(self.observations, file_bytes)

    def _revise(
        self, load_id: str, existing_df: DataFrame, observations_df: DataFrame
    ) -> None:
        """Rebuild versions from the observations and stage the differences from `existing_df`."""
        columns = self.schema().names
        with (
            cached(_deduplicate_observations(observations_df, self.spec)) as deduped_df,
            cached(self._build(deduped_df)) as rebuilt_df,
        ):
            staging_tasks = [
                partial(
                    self.stage, load_id, anti_join(rebuilt_df, existing_df, columns)
                ),
                partial(
                    self.stage_removals,
                    load_id,
                    anti_join(existing_df, rebuilt_df, columns),
                ),
            ]
            written_df, removed_df = run_concurrently(self.spark, staging_tasks)
        retained_df = anti_join(existing_df, removed_df, [*self.identity, LOAD]).select(
            columns
        )
        require_valid_history(retained_df.union(written_df), self.spec)

    def _build(self, deduped_df: DataFrame) -> DataFrame:
        versions_df = _collapse_into_versions(
            deduped_df, self.spec, HotKeys.of(deduped_df, [self.key])
        )
        return versions_df.withColumn(IS_CURRENT, col(END_AT).isNull())

    def _spans(self, incoming_df: DataFrame) -> DataFrame:
        """Return the minimum and maximum timestamp and state per key in the incoming load."""
        state = self.spec.state()
        return incoming_df.groupBy(self.spec.key).agg(
            F.min(EFFECTIVE_TS).alias("_from"),
            F.max(EFFECTIVE_TS).alias("_to"),
            F.min(state).alias("_least"),
            F.max(state).alias("_greatest"),
        )

    def _reached(self, stored_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
        """Return the stored versions that the load may affect.

        `_contested` flags those where the load may have a conflicting state within the version.
        """
        state = self.spec.state()
        overlaps = (col(START_AT) <= col("_to")) & (col(EFFECTIVE_TS) >= col("_from"))
        state_matches = (state == col("_least")) & (state == col("_greatest"))
        return (
            lookup_join(
                stored_df, ranges_df, [self.spec.key], spread_by=START_AT, how="inner"
            )
            .filter(col(END_AT).isNull() | (col(END_AT) >= col("_from")))
            .select(*stored_df.columns, (overlaps & ~state_matches).alias("_contested"))
        )

    def _evidence(self, affected_df: DataFrame, key_filter: Column) -> DataFrame:
        """Return the earlier observations needed to rebuild the affected versions.

        A version's first and last observations are sufficient unless it is flagged `_contested`.
        Only then is the log read, so a typical load does not replay the history of its keys.
        """
        spec = self.spec
        boundary_df = _get_boundary_observations(
            affected_df.filter("NOT _contested"), spec
        )
        conflicting_df = affected_df.filter("_contested")
        if conflicting_df.isEmpty():
            return boundary_df
        ranges_df = conflicting_df.groupBy(spec.key).agg(
            F.min(START_AT).alias("_from"), F.max(EFFECTIVE_TS).alias("_to")
        )
        logged_df = lookup_join(
            self.observations.rows(key_filter),
            ranges_df,
            [spec.key],
            EFFECTIVE_TS,
            "inner",
        )
        replayed_df = logged_df.filter(
            col(EFFECTIVE_TS).between(col("_from"), col("_to"))
        )
        return boundary_df.unionByName(replayed_df.select(spec.observed))


def _get_boundary_observations(
    versions_df: DataFrame, spec: VersioningSpec
) -> DataFrame:
    """Reconstruct the first and last observation of each version."""
    boundary_df = versions_df.withColumn(
        EFFECTIVE_TS, explode(array(START_AT, EFFECTIVE_TS))
    )
    return boundary_df.select(spec.observed)


def _deduplicate_observations(
    observations_df: DataFrame, spec: VersioningSpec
) -> DataFrame:
    projected_df = observations_df.select(spec.observed)
    return first_per_key(projected_df, [spec.key, EFFECTIVE_TS], spec.precedence())


def _collapse_into_versions(
    deduped_df: DataFrame, spec: VersioningSpec, hot_keys: HotKeys
) -> DataFrame:
    """Collapse runs of equal state within each chunk, then merge them across chunk boundaries."""
    open_ended_df = deduped_df.withColumns(
        {START_AT: col(EFFECTIVE_TS), END_AT: lit(None).cast("timestamp")}
    )
    ordering = Ordering.of(open_ended_df, hot_keys, START_AT)
    runs_df = _merge_adjacent_runs(
        ordering.chunked(open_ended_df), spec, ordering.within_chunk()
    )
    if ordering.hot:
        is_boundary = (
            lag(START_AT).over(ordering.within_chunk()).isNull() | col(END_AT).isNull()
        )
        runs_df = _merge_adjacent_runs(
            ordering.with_edges(runs_df, is_boundary), spec, ordering.across_chunks()
        )
    return runs_df.select(*spec.observed, START_AT, END_AT)


def _merge_adjacent_runs(
    runs_df: DataFrame, spec: VersioningSpec, window: WindowSpec
) -> DataFrame:
    """Merge consecutive runs with equal state. A run that already has an end is not extended."""
    state = spec.state()
    is_run_end = col(END_AT).isNotNull() | ~state.eqNullSafe(lead(state).over(window))
    is_run_start = lag("_closes", default=True).over(window)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        runs_df.withColumns(
            {
                "_closes": is_run_end,
                END_AT: coalesce(END_AT, lead(START_AT).over(window)),
            }
        )
        .withColumn("_opened", when(is_run_start, col(START_AT)))
        .withColumn(START_AT, last("_opened", ignorenulls=True).over(running_window))
        .filter("_closes")
    )
