"""Test sketch-based approximations against exact results."""

from collections import defaultdict

import pytest

from farelake.queries import reports
from farelake.queries.expected import compose_sql
from tests.comparison import count_row_occurrences, collect_records, run_sql


@pytest.fixture(params=["odd_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(statement: str, data_dir: str) -> list[tuple]:
    sql = compose_sql(f"-- uses: valid_events, ride_outcomes\n{statement}")
    return list(count_row_occurrences(run_sql(sql, data_dir)).elements())


def test_approx_distinct_counts_are_within_five_percent_at_every_grain(spark, data_dir):
    statement = """
        SELECT pickup_city_id, date_trunc('month', booking_timestamp)::DATE AS month,
            count(DISTINCT passenger_id), count(DISTINCT driver_id)
        FROM valid_events
        WHERE pickup_city_id IS NOT NULL AND booking_timestamp IS NOT NULL
        GROUP BY CUBE (pickup_city_id, month)"""
    exact_counts = {row[:2]: row[2:] for row in query_exact_rows(statement, data_dir)}
    actual = list(
        count_row_occurrences(reports.approx_active_riders(spark, data_dir)).elements()
    )
    assert len(actual) == len(exact_counts)
    for grain, city, month, *estimates in actual:
        assert grain == (
            "_".join(["city"] * (city is not None) + ["month"] * bool(month)) or "all"
        )
        assert estimates == pytest.approx(exact_counts[city, month], rel=0.05, abs=2)


def test_fare_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    statement = """
        SELECT pickup_city_id, vehicle_type_id, total_fare
        FROM ride_outcomes WHERE is_completed AND total_fare IS NOT NULL"""
    fares_by_group = defaultdict(list)
    for city, vehicle_type, fare in query_exact_rows(statement, data_dir):
        fares_by_group[city, vehicle_type].append(fare)
    actual = collect_records(reports.approx_fare_quantiles(spark, data_dir))
    assert len(actual) == len(fares_by_group)
    for row in actual:
        fares = fares_by_group[row["pickup_city_id"], row["vehicle_type_id"]]
        assert row["rides"] == len(fares)
        for percentile in (25, 50, 90, 99):
            estimate = row[f"p{percentile}_fare"]
            assert (
                sum(fare < estimate for fare in fares)
                <= (percentile + 0.5) / 100 * len(fares) + 1
            )
            assert (
                sum(fare <= estimate for fare in fares)
                >= (percentile - 0.5) / 100 * len(fares) - 1
            )


def test_frequent_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    spark, data_dir
):
    statement = """
        SELECT pickup_location_id, dropoff_location_id, count(*) FROM ride_outcomes
        WHERE pickup_location_id || dropoff_location_id IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:2]: row[2] for row in query_exact_rows(statement, data_dir)}
    total = sum(exact_counts.values())
    actual = {
        row[:2]: row[2:]
        for row in count_row_occurrences(
            reports.approx_frequent_routes(spark, data_dir)
        )
    }
    assert (
        actual.keys()
        >= {
            route
            for route, ride_count in exact_counts.items()
            if ride_count >= total / 1000
        }
        != set()
    )
    for route, (estimate, reported_total) in actual.items():
        assert reported_total == total
        assert (
            abs(estimate - exact_counts[route]) <= total / 2000 <= exact_counts[route]
        )
