"""Replay repaired dead letters into staging, each at most once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, struct, when

from farelake.functions.bands import first_match
from farelake.operators.joins import semi_join, anti_join
from farelake.operators.latest import LatestTable, first_per_key
from farelake.plans.bronze import Bronze
from farelake.plans.fact import FACT_COLUMNS
from farelake.quality.rules import rejection_reason
from farelake.schema import INGEST_ORDER, RIDE_FIELDS
from farelake.sources.decode import decode_messages
from farelake.sources.order import with_arrival_order
from farelake.storage.loads import LoadLog
from farelake.storage.tables import Table

_POSITION_COLUMNS = ["partition", "offset"]


@dataclass(frozen=True)
class DeadLetterReplay:
    """Replays from the dead-letter table alone. `refine` propagates newly staged rows to `fact`.

    A replay first persists the selected repairs and the current fact rows. All later steps read
    that checkpoint, so an interrupted replay produces the same result when resumed.
    """

    bronze: Bronze
    fact: LatestTable
    refine: Callable[[], None]

    @property
    def chosen(self) -> LoadLog:
        """The decoded repairs selected for replay, each with its dead letter's broker position."""
        return LoadLog(self.bronze.spark, f"{self.bronze.folder}/replayed_repairs")

    @property
    def facts_before(self) -> LoadLog:
        return self.chosen.beside("facts_before")

    @property
    def outcomes(self) -> Table:
        """Each dead letter's outcome (replayed, still_rejected or no_repair) and resulting changes."""
        return Table(self.bronze.spark, f"{self.bronze.folder}/dead_letter_outcomes")

    def replay(self, repairs_df: DataFrame) -> None:
        """Stage the valid repair with the lowest repair_id for each unresolved dead letter.

        `repairs_df` has repair_id, the dead letter's partition and offset, and the corrected value.
        """
        self._carry_out()
        self._choose(repairs_df)
        self._carry_out()
        outcome = first_match(
            {"replayed": col("repair_id").isNotNull(), "still_rejected": col("tried")},
            otherwise="no_repair",
        )
        attempts_df = self._tried.read().withColumn("tried", lit(True))
        effects_df = self._effects.read()
        self.outcomes.replace(
            self.bronze.dead_letters.read()
            .join(attempts_df.distinct(), _POSITION_COLUMNS, "left")
            .join(effects_df, _POSITION_COLUMNS, "left")
            .select(
                *_POSITION_COLUMNS,
                "reason",
                outcome.alias("outcome"),
                *effects_df.columns[2:],
            )
        )

    @property
    def _tried(self) -> LoadLog:
        return self.chosen.beside("tried")

    @property
    def _effects(self) -> LoadLog:
        return LoadLog(self.bronze.spark, f"{self.bronze.folder}/replay_effects")

    def _choose(self, repairs_df: DataFrame) -> None:
        previous_loads = self.chosen.loads()
        dead_letters_df = self.bronze.dead_letters.read()
        load = f"replay-{len(previous_loads):06d}"
        if previous_loads:
            dead_letters_df = anti_join(
                dead_letters_df, self.chosen.read(), _POSITION_COLUMNS
            )
        attempts_df = repairs_df.join(
            dead_letters_df.drop("value", "reason"), _POSITION_COLUMNS
        )
        decoded_df = decode_messages(attempts_df, keep_raw=True, carry=["repair_id"])
        first_valid_df = first_per_key(
            decoded_df.filter(rejection_reason().isNull()),
            _POSITION_COLUMNS,
            ["repair_id"],
        )
        snapshots_df = with_arrival_order(first_valid_df).select(
            *_POSITION_COLUMNS, "repair_id", *RIDE_FIELDS, INGEST_ORDER
        )
        selected_df = self.chosen.stage(load, self.bronze.erased.blanked(snapshots_df))
        self._tried.stage(load, attempts_df.select(_POSITION_COLUMNS).distinct())
        self.facts_before.stage(load, self.fact.rows_of(selected_df))
        self.chosen.publish(load)

    def _carry_out(self) -> None:
        for load in filter(self._effects.needs, self.chosen.loads()):
            selected_df = self.chosen.read_load(load)
            if not selected_df.isEmpty():
                self.bronze.staging.append(
                    load, selected_df.select(*RIDE_FIELDS, INGEST_ORDER)
                )
                self.refine()
            replayed_df = selected_df.select(*_POSITION_COLUMNS, "repair_id", "ride_id")
            self._effects.append(
                load, self._compared(replayed_df, self.facts_before.read_load(load))
            )

    def _compared(self, replayed_df: DataFrame, before_df: DataFrame) -> DataFrame:
        def to_row_images(rides_df: DataFrame, alias: str) -> DataFrame:
            return rides_df.select("ride_id", struct(*FACT_COLUMNS).alias(alias))

        old, new = col("old"), col("new")
        changed_columns = (
            when(~old[name].eqNullSafe(new[name]), name)
            for name in sorted(FACT_COLUMNS)
        )
        change_type = first_match(
            {"insert": old.isNull(), "update": old != new}, otherwise="none"
        )
        staged_by_ride = semi_join(
            self.bronze.staging.read(), replayed_df, ["ride_id"]
        ).groupBy("ride_id")
        return (
            replayed_df.join(
                staged_by_ride.agg(count("*").alias("staged_events")), "ride_id"
            )
            .join(to_row_images(self.fact.rows_of(replayed_df), "new"), "ride_id")
            .join(to_row_images(before_df, "old"), "ride_id", "left")
            .select(
                *replayed_df.columns,
                "staged_events",
                change_type.alias("fact_change"),
                when(change_type == "update", concat_ws(",", *changed_columns)).alias(
                    "changed_columns"
                ),
                old["total_fare"].alias("old_total_fare"),
                new["total_fare"].alias("new_total_fare"),
            )
        )
