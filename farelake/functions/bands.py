"""Labelled bands for dashboard grouping. Nulls always fall into the last band."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

# Dashboard labels and their bounds. The numeric prefixes define the sort order.
TIME_OF_DAY_BANDS = {
    "1 Morning peak (5-9)": (5, 9),
    "2 Midday (10-15)": (10, 15),
    "3 Evening peak (16-19)": (16, 19),
    "4 Night (20-23)": (20, 23),
}
DEFAULT_TIME_OF_DAY_BAND = "5 Late night (0-4)"
DISTANCE_BAND_LIMITS = {
    "1 Under 2 mi": 2,
    "2 2-5 mi": 5,
    "3 5-10 mi": 10,
    "4 10-20 mi": 20,
}
TOP_DISTANCE_BAND = "5 20+ mi"
SURGE_BAND_LIMITS = {
    "1 No surge": 1.0,
    "2 Low (1.0-1.5x)": 1.5,
    "3 Medium (1.5-2.0x)": 2.0,
}
TOP_SURGE_BAND = "4 High (2.0x+)"
RIDE_COUNT_BAND_LIMITS = {
    "1 ride": 1,
    "2-4 rides": 4,
    "5-9 rides": 9,
    "10-24 rides": 24,
}
TOP_RIDE_COUNT_BAND = "25+ rides"
UNKNOWN = "Unknown"
NOT_CANCELLED = "Not cancelled"


def first_match(conditions: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def time_of_day() -> Column:
    labels = {
        h: label
        for label, (lo, hi) in TIME_OF_DAY_BANDS.items()
        for h in range(lo, hi + 1)
    }
    labels_by_hour = lit(
        [labels.get(hour, DEFAULT_TIME_OF_DAY_BAND) for hour in range(24)]
    )
    return coalesce(get(labels_by_hour, "booking_hour"), lit(DEFAULT_TIME_OF_DAY_BAND))


def distance_band() -> Column:
    miles = col("distance_miles")
    return first_match(
        {label: miles < limit for label, limit in DISTANCE_BAND_LIMITS.items()},
        TOP_DISTANCE_BAND,
    )


def surge_band() -> Column:
    surge = col("surge_multiplier")
    return first_match(
        {label: surge <= limit for label, limit in SURGE_BAND_LIMITS.items()},
        TOP_SURGE_BAND,
    )


def ride_count_band(num_rides: Column) -> Column:
    return first_match(
        {label: num_rides <= limit for label, limit in RIDE_COUNT_BAND_LIMITS.items()},
        TOP_RIDE_COUNT_BAND,
    )


def coalesce_unknown(col_name: str) -> Column:
    return coalesce(col_name, lit(UNKNOWN))
