"""Spatiotemporal proximity joins."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    unix_micros,
    unix_seconds,
    when,
)

from farelake.functions.time import MICROS_PER_SECOND
from farelake.operators.joins import left_join_where
from farelake.operators.skew import SHARD, HotKeys

EARTH_RADIUS_METRES = 6_371_000

_CELL_COLUMNS = ("_band", "_column", "_slot")
# The join output is partitioned by these keys, so grouping by a superset of them needs no shuffle.
NEIGHBOURHOOD_KEYS = (*_CELL_COLUMNS, SHARD)

# Pad the cell search radius by this factor so that rounding errors never drop a match.
_MARGIN = 1.0001
# Shuffling one replicated observation costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 10
_MAX_GRID_RESOLUTION = 6


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def distance_metres(start: tuple[str, str], end: tuple[str, str]) -> Column:
    """Return the haversine distance between two (latitude, longitude) points.

    The result is null if either coordinate is invalid.
    """
    latitudes = [radians(position[0]) for position in (start, end)]
    sin_half_dlat, sin_half_dlon = (
        sin(radians(col(b) - col(a)) / 2) for a, b in zip(start, end)
    )
    half_chord = sqrt(
        sin_half_dlat**2 + cos(latitudes[0]) * cos(latitudes[1]) * sin_half_dlon**2
    )
    distance = 2 * EARTH_RADIUS_METRES * asin(least(half_chord, lit(1)))
    return when(is_valid_coordinate(*start) & is_valid_coordinate(*end), distance)


@dataclass(frozen=True)
class Grid:
    """A spatiotemporal grid with `detail` cells across a point's search range in each dimension.

    The globe is divided into latitude bands, and each band into as many columns as fit, which also
    handles the poles and the antimeridian. A search range overlaps about (detail + 1)^3 cells. They
    cover 10 times the exact search volume at detail 1, 4.3 times at 2 and 2.5 times at 4.
    """

    reach_degrees: float
    seconds: int
    detail: int = 1

    def placed(self, points_df: DataFrame) -> DataFrame:
        """Assign each point to the grid cell that contains it."""
        cell_cols = {"_band": self._band(col("latitude")), "_slot": self._slot(0)}
        column_index = pmod(self._column(col("longitude")), self._columns())
        return points_df.withColumns(cell_cols).withColumn("_column", column_index)

    def reached(self, points_df: DataFrame) -> DataFrame:
        """Explode each point to every cell within its search radius and the following `seconds`."""
        latitude = col("latitude")
        longitude = col("longitude")
        radius = self.reach_degrees
        longitude_delta = when(
            F.abs(latitude) + radius < 90,
            degrees(asin(math.sin(math.radians(radius)) / cos(radians(latitude)))),
        ).otherwise(180)
        west = self._column(longitude - longitude_delta)
        east = least(
            self._column(longitude + longitude_delta), west + self._columns() - 1
        )
        bands = sequence(self._band(latitude - radius), self._band(latitude + radius))
        return (
            points_df.withColumn("_band", explode(bands))
            .withColumn("_column", explode(sequence(west, east)))
            .withColumn("_column", pmod("_column", self._columns()))
            .withColumn(
                "_slot", explode(sequence(self._slot(0), self._slot(self.seconds)))
            )
        )

    def detail_for(self, points_df: DataFrame) -> int:
        """Choose the resolution that minimizes the cost of replication plus wasted comparisons."""
        counts_df = (
            self.placed(points_df)
            .groupBy(*_CELL_COLUMNS)
            .agg(count("*").cast("double").alias("n"))
        )
        cell_density = counts_df.selectExpr("sum(n * n) / sum(n)").first()[0] or 1
        return min(
            math.ceil((cell_density / _COMPARISONS_PER_COPY) ** 0.25),
            _MAX_GRID_RESOLUTION,
        )

    def _side(self) -> float:
        return 2 * self.reach_degrees / self.detail

    def _band(self, latitude: Column) -> Column:
        return floor((latitude + 90) / self._side())

    def _columns(self) -> Column:
        mid_latitude = radians((col("_band") + 0.5) * self._side() - 90)
        return greatest(floor(cos(mid_latitude) * (360 / self._side())), lit(1))

    def _column(self, longitude: Column) -> Column:
        return floor((longitude + 180) / 360 * self._columns())

    def _slot(self, offset_seconds: int) -> Column:
        return floor((unix_seconds("at") + offset_seconds) * self.detail / self.seconds)


def join_recent_nearby(
    probes_df: DataFrame,
    observations_df: DataFrame,
    metres: float,
    seconds: int,
    spread_by: str,
    condition: Column,
    detail: int | None = None,
) -> DataFrame:
    """Left-join each probe to the observations within `metres` of it and up to `seconds` before it.

    Both inputs need `latitude`, `longitude` and `at`, and their other column names must not overlap.
    The result has those other columns, the great-circle distance `metres` and `NEIGHBOURHOOD_KEYS`.

    Each observation is replicated to every `Grid` cell in range, while a probe maps to one cell.
    Unless `detail` is given, denser observations get a finer grid. Skewed cells are salted.
    """
    angle = metres / EARTH_RADIUS_METRES
    grid = Grid(math.degrees(angle) * _MARGIN, seconds)
    grid = replace(grid, detail=detail or grid.detail_for(observations_df))
    replicated_df = grid.reached(_with_cartesian_point(observations_df, "_seen")).drop(
        "latitude", "longitude", "at"
    )
    probe_cells_df = grid.placed(_with_cartesian_point(probes_df, "_here")).drop(
        "latitude", "longitude", "at"
    )

    offsets = [col(f"_here_{axis}") - col(f"_seen_{axis}") for axis in "xyz"]
    chord = sqrt(sum(offset * offset for offset in offsets))
    is_recent = (col("_here_t") - col("_seen_t")).between(
        0, seconds * MICROS_PER_SECOND
    )
    hot_cells = HotKeys.of(probe_cells_df, _CELL_COLUMNS)
    joined_df = left_join_where(
        hot_cells.deal(probe_cells_df, spread_by),
        hot_cells.copy_for_shuffle(replicated_df),
        NEIGHBOURHOOD_KEYS,
        is_recent & (chord <= 2 * math.sin(angle / 2)) & condition,
    )
    passthrough_cols = [name for name in joined_df.columns if not name.startswith("_")]
    distance = 2 * EARTH_RADIUS_METRES * asin(chord / 2)
    return joined_df.select(
        *NEIGHBOURHOOD_KEYS, *passthrough_cols, distance.alias("metres")
    )


def _with_cartesian_point(df: DataFrame, prefix: str) -> DataFrame:
    """Add unit-sphere coordinates and epoch microseconds, to avoid per-pair trigonometry."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return df.withColumns(
        {
            f"{prefix}_x": cos(latitude) * cos(longitude),
            f"{prefix}_y": cos(latitude) * sin(longitude),
            f"{prefix}_z": sin(latitude),
            f"{prefix}_t": unix_micros("at"),
        }
    )
