"""The eight dimensions: three SCD Type 2 dimensions, four lookups and the date dimension."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    dayofweek,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    year,
)

from farelake.functions.time import Period, date_key
from farelake.operators.versions import EFFECTIVE_TS, END_AT, START_AT, VersioningSpec
from farelake.schema import (
    CITIES,
    INGEST_ORDER,
    PAYMENT_METHODS,
    REASONS,
    STATUSES,
    VEHICLE_MAKE,
    VEHICLE_TYPE,
    Lookup,
    ReferenceMap,
)
from farelake.sources.reference_data import ReferenceData

CALENDAR_PERIOD = Period(date(2024, 1, 1), date(2027, 12, 31))

LOOKUP_DIMENSIONS = {
    "dim_city": CITIES,
    "dim_payment_method": PAYMENT_METHODS,
    "dim_ride_status": STATUSES,
    "dim_cancellation_reason": REASONS,
}


@dataclass(frozen=True)
class Profile:
    """An SCD Type 2 dimension entity whose attributes each ride records as of booking time."""

    name: str
    attributes: tuple[str, ...]
    untracked: tuple[str, ...] = ()
    lookups: tuple[Lookup, ...] = ()

    @property
    def key(self) -> str:
        return f"{self.name}_id"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes, EFFECTIVE_TS, START_AT, END_AT]

    @property
    def inputs(self) -> list[str]:
        """The enriched event columns required by `observations`."""
        return [self.key, *self.attributes, "booking_timestamp", INGEST_ORDER]

    @property
    def versioning(self) -> VersioningSpec:
        tracked = tuple(name for name in self.attributes if name not in self.untracked)
        return VersioningSpec(self.key, tracked, self.untracked)

    def tracked_only(self) -> "Profile":
        """Return a profile of only the tracked, non-lookup attributes, so it needs no maps.

        These alone determine when a new version starts, provided the maps do not change.
        """
        lookup_columns = {lookup.silver_name for lookup in self.lookups}
        return Profile(
            self.name,
            tuple(col for col in self.versioning.tracked if col not in lookup_columns),
        )

    def observations(self, enriched_df: DataFrame) -> DataFrame:
        """Extract profile observations from valid events, dropping null keys and timestamps."""
        events_df = enriched_df.withColumnRenamed("booking_timestamp", EFFECTIVE_TS)
        has_key_and_timestamp = (
            F.col(self.key).isNotNull() & F.col(EFFECTIVE_TS).isNotNull()
        )
        return events_df.filter(has_key_and_timestamp).select(self.versioning.observed)


DRIVER = Profile(
    "driver",
    ("driver_name", "driver_phone", "driver_license", "driver_rating"),
    untracked=("driver_rating",),
)
PASSENGER = Profile(
    "passenger", ("passenger_name", "passenger_email", "passenger_phone")
)
VEHICLE = Profile(
    "vehicle",
    (
        "vehicle_type_id",
        "vehicle_type",
        "vehicle_make_id",
        "vehicle_make",
        "vehicle_model",
        "vehicle_color",
        "license_plate",
    ),
    lookups=(VEHICLE_TYPE, VEHICLE_MAKE),
)
PROFILES = (DRIVER, PASSENGER, VEHICLE)


def build_lookup_dimension(maps: ReferenceData, source: ReferenceMap) -> DataFrame:
    """Return one row per id with the name that sorts first, dropping ids that overflow an int."""
    int_id = F.col("id").try_cast("int")
    in_range_df = maps.names(source).filter(F.col("id").isNull() | int_id.isNotNull())
    return in_range_df.select(
        int_id.alias(source.id_column),
        F.col("name").alias(f"{source.name_column}_name"),
    )


def calendar(spark: SparkSession, period: Period = CALENDAR_PERIOD) -> DataFrame:
    """Return one row per day. Weeks are ISO weeks starting Monday; day_of_week is 1 for Sunday."""
    day = F.col("calendar_date")
    attributes = {
        "date_key": date_key(day),
        "calendar_date": day,
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "year_month": date_format(day, "yyyy-MM"),
        "day_of_month": F.day(day),
        "day_of_week": dayofweek(day),
        "day_name": date_format(day, "EEEE"),
        "week_of_year": weekofyear(day),
        "week_start_date": trunc(day, "week"),
        "is_weekend": weekday(day) >= 5,
    }
    return period.days(spark).select(
        [value.alias(name) for name, value in attributes.items()]
    )
