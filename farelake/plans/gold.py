"""Gold layer: the star schema tables and the flows that update them."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from farelake.functions.time import Period
from farelake.operators.latest import LatestTable
from farelake.operators.revisions import CHANGE_TYPE, RevisedTable
from farelake.operators.skew import HotKeys
from farelake.operators.versions import IS_CURRENT, VersionedTable
from farelake.plans.dimensions import (
    CALENDAR_PERIOD,
    LOOKUP_DIMENSIONS,
    PROFILES,
    Profile,
    calendar,
    build_lookup_dimension,
)
from farelake.plans.fact import FACT_COLUMNS, FACT_INPUT_COLUMNS, build_fact_candidates
from farelake.schema import INGEST_ORDER
from farelake.session import run_concurrently
from farelake.sources.reference_data import ReferenceData
from farelake.storage.loads import LoadLog
from farelake.storage.scratch import cached
from farelake.storage.tables import ParquetFolder, Table
from farelake.streaming.flows import FlowRunner, Source


@dataclass(frozen=True)
class Gold:
    """The gold tables stored under one folder.

    The input is *enriched* events: valid events with lookup names and ingest order, as stored in
    silver. With `change_feed`, each load also publishes its row-level changes to the fact table.
    """

    spark: SparkSession
    folder: str
    change_feed: bool = False

    @property
    def flows(self) -> FlowRunner:
        return FlowRunner(self.spark, f"{self.folder}/_flows")

    @property
    def fact(self) -> LatestTable:
        path = f"{self.folder}/fact_rides"
        layout = ("booking_date", ["pickup_city_id"])
        return LatestTable(self.spark, path, "ride_id", "ride_event_ts", *layout)

    @property
    def snapshot(self) -> Table:
        """The fact snapshot from `write_snapshot`, as plain clustered Parquet any client can read."""
        path = f"{self.folder}/fact_rides_snapshot"
        return Table(
            self.spark, path, "booking_date", cluster_by=["pickup_city_id", "ride_id"]
        )

    @property
    def load_report(self) -> LoadLog:
        """Counts of rows changed and written by `merge_delivery`, per delivery and table."""
        return LoadLog(self.spark, f"{self.folder}/load_report")

    def history(self, profile: Profile) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{profile.table}", profile.versioning
        )

    def table(self, name: str) -> Table:
        """Return the date dimension or a lookup dimension by name."""
        return Table(self.spark, f"{self.folder}/{name}")

    def tables(self) -> list[ParquetFolder]:
        """Return the fact table and the eight dimensions."""
        scd_tables = map(self.history, PROFILES)
        return [
            self.fact,
            *scd_tables,
            *map(self.table, ["dim_date", *LOOKUP_DIMENSIONS]),
        ]

    def rides(self) -> DataFrame:
        return self.fact.read().select(*FACT_COLUMNS)

    def rides_to_reuse(
        self, period: Period, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        return self.rides().filter(period.contains("booking_date")).select(*columns)

    def versions(self, profile: Profile) -> DataFrame:
        return self.history(profile).read().select(profile.columns)

    def current(self, profile: Profile) -> DataFrame:
        return self.history(profile).current().select(profile.key, *profile.attributes)

    def calendar(self, period: Period = CALENDAR_PERIOD) -> DataFrame:
        """Return every day in the period, generating the rows if dim_date does not cover it."""
        stored_df = (
            self.table("dim_date").read().filter(period.contains("calendar_date"))
        )
        return (
            stored_df
            if stored_df.count() == period.length
            else calendar(self.spark, period)
        )

    def hot_keys(self, key: str) -> HotKeys:
        return HotKeys.of(self.fact.read(), [key])

    def changes(self, *loads: str) -> DataFrame:
        """Return the change feed for the given loads: inserts and update pre- and post-images."""
        return self.fact.feed.read_load(*loads).select(CHANGE_TYPE, *FACT_COLUMNS)

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run Spark SQL that uses unqualified gold table names and `:name` parameter markers."""
        for table in self.tables():
            if table.name in statement.lower() and table.exists():
                table.read().drop(INGEST_ORDER, IS_CURRENT).createOrReplaceTempView(
                    table.name
                )
        return self.spark.sql(statement, parameters)

    def write_snapshot(self, rides_df: DataFrame) -> None:
        """Overwrite the snapshot with the given fact rows, reclustering the files."""
        self.snapshot.replace(rides_df.select(*FACT_COLUMNS))

    def merge_rides(self, load: str, enriched_df: DataFrame) -> None:
        """Upsert one load into the fact table. An older event never overwrites a newer state."""
        self.fact.merge(load, build_fact_candidates(enriched_df), self.change_feed)

    def merge_profiles(
        self, profile: Profile, load: str, enriched_df: DataFrame
    ) -> None:
        """Merge one load into an SCD Type 2 dimension. Late-arriving events correct past versions."""
        self.history(profile).merge(load, profile.observations(enriched_df))

    def merge_delivery(self, delivery_number: int, enriched_df: DataFrame) -> None:
        """Merge a delivery into the fact and SCD Type 2 tables. Idempotent per delivery number."""
        load = f"delivery-{delivery_number:08d}"
        if not self.load_report.needs(load):
            return
        merges = [
            self.merge_rides,
            *(partial(self.merge_profiles, p) for p in PROFILES),
        ]
        with cached(enriched_df):
            run_concurrently(
                self.spark, (partial(merge, load, enriched_df) for merge in merges)
            )
        tables = [self.fact, *map(self.history, PROFILES)]
        count_dfs = run_concurrently(
            self.spark, (partial(_count_changes, table, load) for table in tables)
        )
        with cached(reduce(DataFrame.union, count_dfs)) as counts_df:
            self.load_report.append(load, self._report(delivery_number, counts_df))

    def update_fact(self, source: Source, flow: str = "fact_rides") -> None:
        """Incrementally upsert enriched events. Each source needs a unique `flow` name."""
        self.flows.apply(flow, source, self.merge_rides, columns=FACT_INPUT_COLUMNS)

    def update_history(
        self, profile: Profile, source: Source, flow: str | None = None
    ) -> None:
        """Incrementally merge enriched events. Each source needs a unique `flow` name."""
        merge = partial(self.merge_profiles, profile)
        self.flows.apply(flow or profile.table, source, merge, columns=profile.inputs)

    def update_lookup(self, name: str, maps: ReferenceData) -> None:
        self.table(name).replace(build_lookup_dimension(maps, LOOKUP_DIMENSIONS[name]))

    def update_calendar(self, period: Period = CALENDAR_PERIOD) -> None:
        self.table("dim_date").replace(calendar(self.spark, period))

    def update(
        self,
        source: Source,
        maps: ReferenceData,
        table_names: Iterable[str] | None = None,
        period: Period = CALENDAR_PERIOD,
    ) -> None:
        """Update all nine tables, or only `table_names`, from enriched events and reference maps."""
        jobs: dict[str, Callable[[], None]] = {
            "fact_rides": partial(self.update_fact, source),
            **{p.table: partial(self.update_history, p, source) for p in PROFILES},
            "dim_date": partial(self.update_calendar, period),
            **{
                name: partial(self.update_lookup, name, maps)
                for name in LOOKUP_DIMENSIONS
            },
        }
        run_concurrently(
            self.spark,
            [jobs[name] for name in (jobs if table_names is None else table_names)],
        )

    def _report(self, delivery_number: int, counts_df: DataFrame) -> DataFrame:
        """Add load_no and row_count, deriving the count from earlier reports to avoid a table scan."""
        net_changes_df = counts_df.selectExpr(
            "table_name", "inserted - deleted AS rows"
        )
        if self.load_report.loads():
            net_changes_df = net_changes_df.union(
                self.load_report.read().selectExpr("table_name", "inserted - deleted")
            )
        row_counts_df = net_changes_df.groupBy("table_name").agg(
            F.sum("rows").alias("row_count")
        )
        return counts_df.join(row_counts_df, "table_name").select(
            lit(delivery_number).alias("load_no"),
            *(
                "table_name",
                "inserted",
                "updated",
                "deleted",
                "row_count",
                "rows_written",
            ),
        )


def _count_changes(table: RevisedTable, load: str) -> DataFrame:
    change_types = {
        "inserted": "insert",
        "updated": "update_postimage",
        "deleted": "delete",
    }
    return table.changes(load).select(
        lit(table.name).alias("table_name"),
        *(
            count_if(col(CHANGE_TYPE) == value).alias(name)
            for name, value in change_types.items()
        ),
        lit(table.read_load(load).count()).cast("bigint").alias("rows_written"),
    )
