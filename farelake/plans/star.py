"""The star schema computed on the fly from an event log, without persisting its tables."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from farelake.functions.time import Period, utc_date
from farelake.operators.skew import HotKeys
from farelake.operators.versions import build_versions, get_current_state
from farelake.plans.dimensions import CALENDAR_PERIOD, Profile, calendar
from farelake.plans.fact import latest_rides
from farelake.quality.rules import filter_valid
from farelake.schema import INGEST_ORDER, LOOKUPS, Lookup
from farelake.sources.reference_data import ReferenceData
from farelake.storage.scratch import materialize


class StarSchema(Protocol):
    """Read interface for reports, backed by stored tables (`Gold`) or events (`DerivedStar`)."""

    def rides(self) -> DataFrame:
        """Return one row per ride."""

    def rides_to_reuse(
        self, period: Period, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Materialize the rides booked in a period so a report can read them more than once."""

    def versions(self, profile: Profile) -> DataFrame:
        """Return one row per version of each driver, passenger or vehicle."""

    def current(self, profile: Profile) -> DataFrame:
        """Return the key and attributes of the current versions."""

    def calendar(self, period: Period = CALENDAR_PERIOD) -> DataFrame:
        """Return one row per day of the period."""

    def hot_keys(self, key: str) -> HotKeys:
        """Scan an ID column for skewed values shared by a large number of rides."""


@dataclass(frozen=True)
class DerivedStar:
    """A `StarSchema` over the staged event log. Rides only include the names from `lookups`."""

    events: DataFrame
    maps: ReferenceData
    lookups: Sequence[Lookup] = LOOKUPS
    _hot: dict[str, HotKeys] = field(default_factory=dict, init=False, repr=False)

    def as_known_on(self, day: date) -> "DerivedStar":
        """Return a point-in-time view using only events ingested on or before `day` (UTC)."""
        return replace(self, events=self.events.filter(utc_date("ingest_ts") <= day))

    def rides(self) -> DataFrame:
        return latest_rides(self.events, self.maps, self.lookups)

    def rides_to_reuse(
        self, period: Period, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        return materialize(
            self.rides().filter(period.contains("booking_date")).select(*columns)
        )

    def versions(self, profile: Profile) -> DataFrame:
        observations = self._observations(profile)
        hot_keys = self.hot_keys(profile.key).without_null()
        return build_versions(observations, profile.versioning, hot_keys).select(
            profile.columns
        )

    def current(self, profile: Profile) -> DataFrame:
        latest = get_current_state(self._observations(profile), profile.versioning)
        return latest.select(profile.key, *profile.attributes)

    def calendar(self, period: Period = CALENDAR_PERIOD) -> DataFrame:
        return calendar(self.events.sparkSession, period)

    def hot_keys(self, key: str) -> HotKeys:
        if key not in self._hot:
            self._hot[key] = HotKeys.of(self.events, [key])
        return self._hot[key]

    def _observations(self, profile: Profile) -> DataFrame:
        events = filter_valid(self.events).withColumnRenamed("ingest_seq", INGEST_ORDER)
        return profile.observations(self.maps.with_names(events, profile.lookups))
