"""Orchestrate a triggered lakehouse run, from landed files and the live feed to the star schema."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from farelake.functions.time import Period
from farelake.operators.revisions import RevisedTable
from farelake.plans.bronze import INITIAL_BACKFILL, Bronze
from farelake.plans.dimensions import CALENDAR_PERIOD
from farelake.plans.erasure import Erasure
from farelake.plans.gold import Gold
from farelake.plans.replay import DeadLetterReplay
from farelake.plans.silver import Silver
from farelake.quality.ledger import QualityLedger
from farelake.schema import REFERENCE_MAPS
from farelake.session import run_concurrently
from farelake.sources.feed import Feed
from farelake.sources.landing import Landing
from farelake.sources.reference_data import ReferenceData
from farelake.storage import files
from farelake.storage.compaction import TARGET_FILE_BYTES, compact, count_data_files
from farelake.storage.loads import LoadLog
from farelake.storage.tables import ParquetFolder, Table
from farelake.streaming.flows import Source


@dataclass(frozen=True)
class Sources:
    """Input sources for a run. Each backfill is staged once, so a new one needs a new name."""

    map_landing: Landing
    history_landing: Landing
    feed: Feed
    backfill: str = INITIAL_BACKFILL


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver and gold layers under one root folder.

    Silver and gold are stored in numbered generations. A full refresh builds the next generation
    alongside the published one and switches only once it is complete, so readers see no downtime.

    `gold_tables` limits which gold tables are maintained. `on_layer` is called with each layer's name
    once it is up to date. With `keep_dead_letters`, invalid messages are also stored for `replay`.
    """

    spark: SparkSession
    root: str
    gold_tables: Sequence[str] | None = None
    calendar: Period = CALENDAR_PERIOD
    change_feed: bool = True
    keep_dead_letters: bool = False
    on_layer: Callable[[str], None] | None = None

    @property
    def bronze(self) -> Bronze:
        return Bronze(self.spark, f"{self.root}/bronze")

    @property
    def silver(self) -> Silver:
        return self._silver(self.generation())

    @property
    def gold(self) -> Gold:
        return self._gold(self.generation())

    @property
    def ledger(self) -> QualityLedger:
        return QualityLedger(self.spark, f"{self.root}/quality_ledger")

    @property
    def replay(self) -> DeadLetterReplay:
        bronze = self.bronze
        refine = partial(self.refine, bronze.staging, bronze.maps())
        return DeadLetterReplay(bronze, self.gold.fact, refine)

    @property
    def datasets(self) -> str:
        """The default folder for published dashboard datasets."""
        return f"{self.root}/datasets"

    def erasure(self, *other_tables: ParquetFolder) -> Erasure:
        """Return an `Erasure` covering the tables under the root and any copies in `other_tables`."""
        silver_tables = (
            self._silver(generation).rides for generation in self._generations("silver")
        )
        gold_layers = [
            self._gold(generation) for generation in self._generations("gold")
        ]
        extra_tables = [self.replay.chosen, self.replay.facts_before, *other_tables]
        detail_table = Table(self.spark, f"{self.datasets}/rides_detail")
        return Erasure(
            self.bronze, gold_layers, [*silver_tables, *extra_tables, detail_table]
        )

    def run(self, sources: Sources, full_refresh: bool = False) -> None:
        """Process all new input through every layer, then stop.

        Safe to rerun at any time, including after a failure: completed work is not repeated.
        """
        self.erasure().finish()
        bronze = self.bronze
        messages_df = sources.feed.stream(self.spark)
        ingestion_jobs = [
            partial(bronze.load_maps, sources.map_landing),
            partial(
                bronze.stage, sources.history_landing, messages_df, sources.backfill
            ),
        ]
        if self.keep_dead_letters:
            ingestion_jobs.append(partial(bronze.divert, messages_df))
        run_concurrently(self.spark, ingestion_jobs)
        self._report("bronze")
        self.refine(bronze.staging, bronze.maps(), full_refresh)

    def refine(
        self, staged_events: Source, maps: ReferenceData, full_refresh: bool = False
    ) -> None:
        """Update silver from a source of staged events, and gold from silver.

        By default only new events are enriched with `maps`. With `full_refresh`, both layers are
        rebuilt with new flows, so the entire history is enriched again.
        """
        self.erasure().finish()
        generation = self._unused() if full_refresh else self.generation()
        silver = self._silver(generation)
        silver.update(staged_events, maps)
        self._report("silver")
        gold = self._gold(generation)
        gold.update(silver.rides, maps, self.gold_tables, self.calendar)
        self.erasure().validate()
        files.create_text(self.spark, f"{self.root}/_published/v{generation}")
        self._report("gold")
        self.ledger.record(silver.rides, gold.fact)

    def compact(self, file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
        """Compact small files in the incrementally loaded tables. Call this between runs.

        Returns row and data file counts per table_name, read from storage before and after.
        """

        def compact_table(table: LoadLog) -> tuple:
            rows_before = table.read().count()
            files_before = count_data_files(table)
            if isinstance(table, RevisedTable):
                table.compact(file_bytes)
            else:
                compact(table, file_bytes)
            return (
                table.name,
                rows_before,
                table.read().count(),
                files_before,
                count_data_files(table),
            )

        self.erasure().finish()
        metrics = run_concurrently(
            self.spark, (partial(compact_table, t) for t in self.growing_tables())
        )
        metrics_ddl = "rows_before bigint, rows_after bigint, files_before bigint, files_after bigint"
        return self.spark.createDataFrame(metrics, f"table_name string, {metrics_ddl}")

    def growing_tables(self) -> list[LoadLog]:
        """Return the stored tables that each run appends to."""
        return [
            t
            for tables in self.tables().values()
            for t in tables
            if isinstance(t, LoadLog)
        ]

    def generation(self) -> int:
        """Return the published generation number of silver and gold."""
        return max(self._generations("_published"), default=1)

    def tables(self) -> dict[str, list[ParquetFolder]]:
        """Return the existing tables, grouped by layer."""
        bronze = self.bronze
        map_tables = [bronze.map_table(source.table) for source in REFERENCE_MAPS]
        layers = {
            "bronze": [
                *map_tables,
                bronze.bulk_rides,
                bronze.live_rides,
                bronze.staging,
            ],
            "silver": [self.silver.rides],
            "gold": self.gold.tables(),
        }
        return {
            layer: [t for t in tables if t.exists()] for layer, tables in layers.items()
        }

    def inventory(self) -> DataFrame:
        """Return table_name, layer and row_count for each table, counting rows from storage."""
        count_dfs = [
            table.read().select(
                lit(table.name).alias("table_name"),
                lit(layer).alias("layer"),
                count("*").alias("row_count"),
            )
            for layer, tables in self.tables().items()
            for table in tables
        ]
        return reduce(DataFrame.union, count_dfs)

    def progress(self) -> DataFrame:
        """Return the run and batch progress records of all flows."""
        layers = (self.bronze, self.silver, self.gold)
        return reduce(
            DataFrame.union, (layer.flows.progress.read() for layer in layers)
        )

    def _silver(self, generation: int) -> Silver:
        return Silver(self.spark, f"{self.root}/silver/v{generation}")

    def _gold(self, generation: int) -> Gold:
        return Gold(self.spark, f"{self.root}/gold/v{generation}", self.change_feed)

    def _unused(self) -> int:
        return max(self._generations("silver"), default=0) + 1

    def _generations(self, folder: str) -> list[int]:
        names = files.list_names(self.spark, f"{self.root}/{folder}")
        return [
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        ]

    def _report(self, layer: str) -> None:
        if self.on_layer:
            self.on_layer(layer)
