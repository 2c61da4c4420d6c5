import math
import random
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql.functions import greatest, least, lit

from farelake.operators.intervals import compute_daily_peaks, find_overlapping_pairs
from farelake.operators.proximity import EARTH_RADIUS_METRES, Grid, join_recent_nearby
from tests.builders import timestamp_at, make_dataframe
from tests.comparison import count_row_occurrences

INTERVAL_SCHEMA = "key string, id int, start timestamp, end timestamp"

pytestmark = pytest.mark.concurrent


def generate_intervals(durations: list[int]) -> list[tuple]:
    rng = random.Random(6)
    starts = (30 * rng.randrange(-100, 100) for _ in range(150))
    return [
        (
            rng.choice("aab"),
            interval_id,
            timestamp_at(start),
            timestamp_at(start + rng.choice(durations)),
        )
        for interval_id, start in enumerate(starts)
    ]


def test_finds_overlapping_pairs_of_short_and_very_long_intervals(spark):
    rows = generate_intervals([1, 30, 30, 60, 60, 960, 70_000, 30_000_000])
    expected = [
        (left[1], right[1])
        for left, right in combinations(rows, 2)
        if left[0] == right[0] and max(left[2], right[2]) < min(left[3], right[3])
    ]
    pairs_df = find_overlapping_pairs(
        make_dataframe(spark, INTERVAL_SCHEMA, rows), "key", "id", "start", "end"
    )
    id_columns = ("earlier.id", "later.id")
    assert count_row_occurrences(
        pairs_df.select(least(*id_columns), greatest(*id_columns))
    ) == Counter(expected)


def test_daily_peaks_match_brute_force_concurrency_counts(spark):
    sparse_intervals = [
        ("c", 900, timestamp_at(-1), timestamp_at(days=4)),
        ("c", 901, timestamp_at(days=9), timestamp_at(1, days=9)),
    ]
    rows = generate_intervals([1, 30, 30, 60, 720]) + sparse_intervals
    expected = []
    for key, day_start in (
        (key, timestamp_at(days=day)) for key in "abc" for day in range(-4, 11)
    ):
        day_end = day_start + timedelta(days=1)
        intervals = [
            (start, end)
            for k, _, start, end in rows
            if k == key and start < day_end and end > day_start
        ]
        start_times = sorted(max(start, day_start) for start, _ in intervals)
        active_counts = [
            sum(start <= ts < end for start, end in intervals) for ts in start_times
        ]
        if intervals:
            peak_at = start_times[active_counts.index(max(active_counts))]
            expected.append(
                (key, day_start.date(), len(intervals), max(active_counts), peak_at)
            )
    assert count_row_occurrences(
        compute_daily_peaks(
            make_dataframe(spark, INTERVAL_SCHEMA, rows), "key", "start", "end"
        )
    ) == Counter(expected)


def generate_points(seed: int) -> list[tuple]:
    """Generate points near a city, the equator, the antimeridian and both poles; a third share one location."""
    rng = random.Random(seed)
    points = [(40.0, -38.0)] * 80
    for latitude, longitude in [(40, -38), (0, 0), (65, 180), (90, 0), (-90, 0)] * 32:
        max_lon_offset = 180 if abs(latitude) == 90 else 0.04
        jittered_lat = max(-90, min(90, latitude + rng.uniform(-0.03, 0.03)))
        points.append(
            (
                jittered_lat,
                (longitude + rng.uniform(-max_lon_offset, max_lon_offset) + 180) % 360
                - 180,
            )
        )
    return [
        (point_id, *coords, timestamp_at(10 * rng.randrange(8)))
        for point_id, coords in enumerate(points)
    ]


def haversine(point1: tuple, point2: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*point1, *point2))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)
    return 2 * EARTH_RADIUS_METRES * math.asin(min(1, half_chord))


def test_adaptive_grid_reduces_candidate_pairs_for_dense_points(spark):
    dense_df = spark.range(20_000).selectExpr(
        "rand(1) * 0.2 latitude",
        "rand(2) * 0.2 longitude",
        "timestamp_seconds(id % 3600) at",
    )
    coarse_grid = Grid(reach_degrees=0.018, seconds=1800)

    def count_candidate_pairs(grid: Grid) -> int:
        probes_df = grid.placed(dense_df.filter("unix_seconds(at) % 100 = 0")).drop(
            *dense_df.columns
        )
        return grid.reached(dense_df).join(probes_df, probes_df.columns).count()

    assert (
        count_candidate_pairs(
            replace(coarse_grid, detail=coarse_grid.detail_for(dense_df))
        )
        < count_candidate_pairs(coarse_grid) / 2.5
    )


@pytest.mark.parametrize("detail", [None, 3])
def test_proximity_join_matches_brute_force_worldwide(spark, detail):
    probes = generate_points(7)
    sightings = generate_points(8)
    expected = Counter()
    for probe_id, *probe_coords, probe_ts in probes:
        nearby_ids = [
            sighting_id
            for sighting_id, *sighting_coords, sighting_ts in sightings
            if 0 <= (probe_ts - sighting_ts).total_seconds() <= 1800
            and haversine(probe_coords, sighting_coords) <= 2000
        ]
        expected.update((probe_id, sighting_id) for sighting_id in nearby_ids or [None])
    point_schema = "latitude double, longitude double, at timestamp"
    result_df = join_recent_nearby(
        make_dataframe(spark, f"probe int, {point_schema}", probes),
        make_dataframe(spark, f"sighting int, {point_schema}", sightings),
        metres=2000,
        seconds=1800,
        spread_by="probe",
        condition=lit(True),
        detail=detail,
    )
    assert count_row_occurrences(result_df, "probe", "sighting") == expected
