"""Time arithmetic in UTC, independent of the session time zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    month,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    year,
)

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class Period:
    """A date range, inclusive of both start and end."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @property
    def length(self) -> int:
        return (self.end - self.start).days + 1

    def including(self, other: "Period") -> "Period":
        """Return the shortest period that covers both this period and `other`."""
        return Period(min(self.start, other.start), max(self.end, other.end))

    def contains(self, date_col: str) -> Column:
        return col(date_col).between(self.start, self.end)

    def days(self, spark: SparkSession, output_col: str = "calendar_date") -> DataFrame:
        """Build a date spine with one row per day of the period."""
        df = spark.range(self.length, numPartitions=1)
        return df.select(
            date_add(lit(self.start), col("id").cast("int")).alias(output_col)
        )


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket, `seconds` wide, containing the timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return pmod(time_bucket(timestamp, SECONDS_PER_HOUR), 24).cast("int")


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add `seconds` to a timestamp. Unlike a day interval, this ignores daylight saving time."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, negative if `end` precedes `start`."""
    return micros_between(start, end) / MICROS_PER_SECOND


def clock_minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed minutes to two decimals, truncating both timestamps to seconds first."""
    return F.round((unix_seconds(end) - unix_seconds(start)) / SECONDS_PER_MINUTE, 2)
