"""Row-level data quality rules applied to events between bronze and silver."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, length, lit, zeroifnull

from farelake.functions.bands import first_match
from farelake.sources.reference_data import KEYS_KNOWN

OUTCOMES = {"passed": "IS TRUE", "failed": "IS FALSE", "unknown": "IS NULL"}


@dataclass(frozen=True)
class Rule:
    """A SQL predicate to check. A null result counts as unknown and never drops a row."""

    name: str
    layer: str
    action: str
    condition: str

    def has(self, outcome: str) -> Column:
        return expr(f"({self.condition}) {OUTCOMES[outcome]}")

    def counter(self, outcome: str) -> str:
        """Return the counter name that flows use to log this outcome."""
        return f"{self.name}_{outcome}"

    def tally(self, outcome: str, among: Column | bool = True) -> Column:
        """Build an aggregate counting rows with this outcome. `warn` rules exclude dropped rows."""
        in_scope = is_valid() & among if self.action == "warn" else among
        return count_if(self.has(outcome) & in_scope)


RIDE_ID_PRESENT = Rule("ride_id_not_null", "bronze", "drop", "ride_id IS NOT NULL")
# A ride has no fare until it ends, so rows with a null fare must not be dropped.
FARE_NOT_NEGATIVE = Rule("total_fare_not_negative", "bronze", "drop", "total_fare >= 0")
PICKUP_AFTER_BOOKING = Rule(
    "pickup_not_before_booking",
    "silver",
    "warn",
    "pickup_timestamp >= booking_timestamp",
)
MAP_KEYS_KNOWN = Rule("map_keys_known", "silver", "warn", KEYS_KNOWN)
# Aggregate check on the fact rows, run before each load is committed.
ONE_ROW_PER_RIDE = Rule(
    "one_row_per_ride", "gold", "validate", "count(*) = count(DISTINCT ride_id)"
)

DROP_RULES = (RIDE_ID_PRESENT, FARE_NOT_NEGATIVE)
RULES = (*DROP_RULES, PICKUP_AFTER_BOOKING, MAP_KEYS_KNOWN)
VALIDITY_FIELDS = ("ride_id", "total_fare")


def is_valid() -> Column:
    """Return a predicate that is true when a row fails no drop rule. It is never null."""
    return expr(" AND ".join(f"({rule.condition}) IS NOT FALSE" for rule in DROP_RULES))


def filter_valid(events: DataFrame) -> DataFrame:
    return events.filter(is_valid())


def rejection_reason() -> Column:
    """Return a decoded message's rejection reason, or null if valid. Requires the raw bytes."""
    return first_match(
        {
            "empty": zeroifnull(length("value")) == 0,
            "malformed": ~col("well_formed"),
            "missing_ride_id": RIDE_ID_PRESENT.has("failed"),
            "negative_fare": FARE_NOT_NEGATIVE.has("failed"),
        }
    )


def build_rule_counters(
    rules: Iterable[Rule], among: Column | bool = True
) -> list[Column]:
    """Build aggregates for `observe`: rows checked, kept and dropped, and each rule's outcomes."""
    return [
        count_if(lit(among)).alias("checked"),
        count_if(is_valid() & among).alias("kept"),
        count_if(~is_valid() & among).alias("dropped"),
        *(
            rule.tally(outcome, among).alias(rule.counter(outcome))
            for rule in rules
            for outcome in OUTCOMES
        ),
    ]
