"""Erase passenger PII from every stored table without reloading the sources."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from farelake.operators.joins import anti_join
from farelake.plans.bronze import Bronze
from farelake.plans.dimensions import PASSENGER
from farelake.plans.gold import Gold
from farelake.quality.validation import require_none
from farelake.session import run_concurrently
from farelake.sources.erasure_list import ErasureList, count_personal_values
from farelake.storage import files
from farelake.storage.amendments import amend
from farelake.storage.loads import LoadLog
from farelake.storage.tables import ParquetFolder


@dataclass(frozen=True)
class Erasure:
    """Erases PII from bronze, every gold generation and `other_tables`, such as the silver tables.

    New input is redacted on ingestion into bronze, so no reload, replay or refresh can restore it.
    """

    bronze: Bronze
    golds: Sequence[Gold]
    other_tables: Sequence[ParquetFolder]

    def erase(self, requests_df: DataFrame) -> None:
        """Record and apply new erasure requests (request_id, passenger_id, requested_at).

        Each is stored with a `matched` flag indicating whether the passenger was found in staging.
        """
        log = self.bronze.erased.requests
        new_df = (
            anti_join(requests_df, log.read(), ["request_id"])
            if log.exists()
            else requests_df
        )
        if not new_df.isEmpty():
            staged_df = self.bronze.staging.read().select(
                "passenger_id", lit(True).alias("matched")
            )
            flagged_df = new_df.join(
                staged_df.distinct(), "passenger_id", "left"
            ).fillna(False, "matched")
            log.append(
                f"erasure-{len(log.loads()):06d}",
                flagged_df.select(*new_df.columns, "matched"),
            )
        self.finish()

    def finish(self) -> None:
        """Apply any pending erasure requests, including those left by an interrupted run."""
        spark = self.bronze.spark
        erasure_list = self.bronze.erased
        if not erasure_list or any(files.list_names(spark, self._checks())):
            return
        jobs = (
            partial(amend, t, erasure_list.exposed, erasure_list.blanked)
            for t in self._tables()
        )
        run_concurrently(spark, jobs)
        for history in (gold.history(PASSENGER) for gold in self.golds):
            if history.loads():
                history.reunite(
                    erasure_list.requests.loads()[-1], erasure_list.requests.read()
                )
        self.validate()

    def validate(self) -> None:
        """Verify that no PII remains for erased passengers, skipping data already validated."""
        spark = self.bronze.spark
        erasure_list = self.bronze.erased
        if not erasure_list:
            return
        folder = self._checks()
        checkpoints = sorted(files.list_names(spark, folder))
        validated_paths = set(
            json.loads(files.read_text(spark, f"{folder}/{checkpoints[-1]}"))
            if checkpoints
            else []
        )
        jobs = []
        for table in filter(ParquetFolder.exists, self._tables()):
            if isinstance(table, LoadLog):
                unchecked_parts = [
                    part
                    for part in table.stored_parts()
                    if table.folder_of(part) not in validated_paths
                ]
                unchecked_df = table.scan(unchecked_parts) if unchecked_parts else None
                validated_paths.update(map(table.folder_of, table.parts()))
            else:
                # Check these tables only once: later rows are copies of rows also written to a log.
                unchecked_df = None if checkpoints else table.stored_rows()
            if unchecked_df is not None:
                error_message = f"{table.name} has personal values of erased passengers"
                jobs.append(
                    partial(
                        require_none, erasure_list.exposed(unchecked_df), error_message
                    )
                )
        run_concurrently(spark, jobs)
        files.create_text(
            spark,
            f"{folder}/{len(checkpoints):08d}.json",
            json.dumps(sorted(validated_paths)),
        )

    def _checks(self) -> str:
        """Return the validation checkpoint folder for the latest batch of requests.

        The first checkpoint marks the erasure as complete.
        """
        return f"{self.bronze.folder}/_erasure_checks/{self.bronze.erased.requests.loads()[-1]}"

    def _tables(self) -> list[ParquetFolder]:
        bronze = self.bronze
        tables = [
            bronze.bulk_rides,
            bronze.live_rides,
            bronze.staging,
            bronze.dead_letters,
        ]
        for gold in self.golds:
            passenger_dim = gold.history(PASSENGER)
            tables += [gold.fact, gold.fact.feed, gold.snapshot]
            tables += [passenger_dim, passenger_dim.observations]
        return [*tables, *self.other_tables]


def audit_personal_data(
    tables: Sequence[ParquetFolder], erasure_list: ErasureList
) -> DataFrame:
    """Return is_listed, row_count and remaining personal_values per table_name and passenger_id."""

    def count_by_passenger(table: ParquetFolder) -> DataFrame:
        df = table.read()
        return df.groupBy(lit(table.name).alias("table_name"), "passenger_id").agg(
            count("*").alias("row_count"),
            F.sum(count_personal_values(df)).alias("personal_values"),
        )

    counts_df = erasure_list.marked(
        reduce(DataFrame.union, map(count_by_passenger, tables))
    )
    return counts_df.select(
        "table_name", "passenger_id", "is_listed", "row_count", "personal_values"
    )
