"""Test reports on small synthetic datasets against manually calculated results."""

from datetime import date
from functools import partial

import pytest

from farelake.queries import dashboards, quality, reports, star
from tests.builders import (
    CANCELLED,
    COMPLETED,
    InputTables,
    timestamp_at,
    make_event_log_rows,
    make_ride,
)
from tests.comparison import collect_records

MINUTES_PER_DAY = 24 * 60

pytestmark = pytest.mark.concurrent


def make_completed_ride(
    name: str, booking_minute: float, fare: float | None, **fields
) -> dict:
    return make_ride(
        name, booking_minute, ride_status_id=COMPLETED, total_fare=fare, **fields
    )


def make_driver_trip(name: str, start: float, end: float, **fields) -> dict:
    timestamps = {
        "pickup_timestamp": timestamp_at(start),
        "dropoff_timestamp": timestamp_at(end),
    }
    return make_ride(name, start, driver_id="d", **timestamps, **fields)


def march_date(day: int) -> date:
    return date(2025, 3, day)


@pytest.fixture
def report(spark, tmp_path):
    """Provide a helper that runs a query on rides and returns the given columns in row order."""

    def run_query(
        query, rides: list[dict], columns: str, tmp_path, **parameters
    ) -> list[tuple]:
        rows = collect_records(
            query(
                spark,
                InputTables(make_event_log_rows(*rides)).write(tmp_path),
                **parameters,
            )
        )
        return [tuple(row[name] for name in columns.split()) for row in rows]

    return partial(run_query, tmp_path=tmp_path)


def test_seven_day_average_handles_partial_window_and_drops_older_days(report):
    rides = [
        make_completed_ride("a", 0, 10.0),
        make_completed_ride("b", MINUTES_PER_DAY - 1, 0.01),
        make_ride("c", 0, ride_status_id=CANCELLED),
    ]
    rides += [
        make_completed_ride("before", -1, 99.0),
        make_completed_ride("last", 7 * MINUTES_PER_DAY, 7.0),
    ]
    columns = "rides revenue avg_fare cancellation_rate_pct revenue_7d_avg rides_7d_avg"
    daily_rows = report(
        dashboards.daily_trend,
        rides,
        columns,
        start_date=march_date(8),
        end_date=march_date(15),
    )
    assert daily_rows[:2] == [
        (3, 10.01, 5.01, 33.33, 10.01, 3.0),
        (0, 0, None, None, 5.01, 1.5),
    ]
    assert daily_rows[6:] == [(0, 0, None, None, 1.43, 0.4), (1, 7.0, 7.0, 0, 1.0, 0.1)]


def test_daily_trend_handles_dates_outside_default_calendar_and_extreme_fares(report):
    booking_minute = (date(2028, 1, 2) - timestamp_at().date()).days * MINUTES_PER_DAY
    rides = [
        make_completed_ride("a", booking_minute, 1e30, surge_multiplier=1e17),
        make_completed_ride("b", booking_minute, 10.0),
    ]
    period = {"start_date": date(2027, 12, 30), "end_date": date(2028, 1, 5)}
    daily_rows = report(
        dashboards.daily_trend, rides, "rides revenue avg_fare avg_surge", **period
    )
    empty_days = [(0, 0, None, None)] * 3
    assert daily_rows == [*empty_days, (2, 1e30, 5e29, 1e17), *empty_days]


def test_scorecard_handles_dates_outside_default_calendar(report):
    day = date(2028, 1, 2)
    rides = [
        make_completed_ride(
            "a", (day - timestamp_at().date()).days * MINUTES_PER_DAY, 1e30
        )
    ]
    period = {"end_date": day}
    actual = report(
        dashboards.city_weekend_scorecard,
        rides,
        "year_month is_weekend revenue",
        **period,
    )
    assert actual == [("2028-01", True, 1e30)]


def test_hotspots_require_five_rides_and_bin_upper_bound_separately(report):
    coordinates = [(0, 0)] * 4 + [(0.99, 0.99)] + [(1, 1)] * 4 + [(14, 10)] * 6
    rides = [
        make_completed_ride(
            f"r{n}", 0, 1.001, pickup_longitude=lon, pickup_latitude=lat
        )
        for n, (lon, lat) in enumerate(coordinates)
    ]
    actual = report(dashboards.pickup_hotspots, rides, "lon_bin lat_bin rides revenue")
    assert actual == [(15, -11, 6, 6.01), (1, -1, 5, 5.01)]


def test_rider_cohorts_at_bucket_boundaries(report):
    ride_counts = {
        "a": 1,
        None: 1,
        "b": 2,
        "c": 4,
        "d": 5,
        "e": 9,
        "f": 10,
        "g": 24,
        "h": 25,
    }
    rides = [
        make_completed_ride(f"{rider}{n}", 0, rider and 1.0, passenger_id=rider)
        for rider, count in ride_counts.items()
        for n in range(count)
    ]
    columns = "passengers rides revenue_share_pct avg_revenue_per_passenger"
    assert report(dashboards.rider_cohorts, rides, columns) == [
        (2, 2, 1.25, 1.0),
        (2, 6, 7.5, 3.0),
        (2, 14, 17.5, 7.0),
        (2, 34, 42.5, 17.0),
        (1, 25, 31.25, 25.0),
    ]


def test_cube_counts_distinct_passengers_per_subtotal(report):
    rides = [
        make_completed_ride("a", 0, 0.1, passenger_id="p", pickup_city_id=1),
        make_completed_ride("b", 0, 0.2, passenger_id="p", pickup_city_id=2),
    ]
    rows = report(dashboards.slicer_cube, rides, "pickup_city rides passengers revenue")
    assert len(rows) == 24
    assert set(rows) == {
        ("Velmora", 1, 1, 0.1),
        ("Ostrevane", 1, 1, 0.2),
        (None, 2, 1, 0.3),
    }


def test_gap_of_exactly_two_hours_does_not_split_shift(report):
    rides = [
        make_driver_trip("a", 0, 40),
        make_driver_trip("inside", 10, 20),
        make_driver_trip("b", 160, 200),
        make_driver_trip("c", 321, 331),
    ]
    actual = report(
        reports.driver_shifts,
        rides,
        "shift_start shift_end trips busy_minutes utilization",
    )
    assert sorted(actual) == [
        (timestamp_at(0), timestamp_at(200), 3, 80, 0.4),
        (timestamp_at(321), timestamp_at(331), 1, 10, 1),
    ]


def test_empty_leg_of_one_degree_in_30_minutes_is_unreachable(report):
    coordinates = {
        "pickup_latitude": 1,
        "pickup_longitude": 0,
        "dropoff_latitude": 0,
        "dropoff_longitude": 0,
    }
    rides = [
        make_driver_trip(ride_id, start, start + 10, **coordinates)
        for ride_id, start in zip("abcd", (0, 40, 170, 301))
    ]
    actual = report(
        reports.driver_empty_legs,
        rides,
        "ride_id idle_minutes empty_miles is_unreachable",
    )
    expected_miles = pytest.approx(69.093, abs=0.001)
    assert sorted(actual) == [
        ("b", 30, expected_miles, True),
        ("c", 120, expected_miles, False),
    ]


def test_riders_expire_from_rolling_windows_after_7_and_28_days(report):
    rides = [
        make_ride(f"{rider}{day}", day * MINUTES_PER_DAY, passenger_id=rider)
        for rider, day in [("a", 0), ("a", 1), ("b", 0)]
    ]
    columns = "calendar_date riders_1d riders_7d riders_28d"
    period = {"start_date": march_date(8)}
    daily_counts = [
        row[1:]
        for row in sorted(
            report(reports.rolling_active_riders, rides, columns, **period)
        )
    ]
    expected = {
        0: (2, 2, 2),
        1: (1, 2, 2),
        6: (0, 2, 2),
        7: (0, 1, 2),
        28: (0, 0, 1),
        29: (0, 0, 0),
    }
    assert {day_offset: daily_counts[day_offset] for day_offset in expected} == expected


def test_rebooking_is_strictly_after_cancellation_and_within_30_minutes(report):
    cancelled = [
        make_ride(f"c{minute}", minute, passenger_id="p", ride_status_id=CANCELLED)
        for minute in (0, 100)
    ]
    completed = [
        make_completed_ride(ride_id, minute, 1.0, passenger_id="p")
        for ride_id, minute in zip("xzyw", (0, 30, 30, 130.01))
    ]
    columns = "ride_id next_ride_id minutes_to_rebook recovered"
    actual = report(
        reports.rebooking_after_cancellation, cancelled + completed, columns
    )
    assert sorted(actual) == [("c0", "y", 30, True), ("c100", None, None, False)]


def test_fleet_snapshot_assigns_midnight_change_to_new_month(report):
    observations = [
        ("v", 0, None),
        ("v", 24 * MINUTES_PER_DAY, 1),
        ("w", 24 * MINUTES_PER_DAY - 1, 1),
    ]
    rides = [
        make_ride(
            f"{vehicle_id}{minute}",
            minute,
            vehicle_id=vehicle_id,
            vehicle_type_id=type_id,
        )
        for vehicle_id, minute, type_id in observations
    ]
    columns = "month_end vehicle_type vehicles new_vehicles changed_vehicles"
    assert sorted(report(star.fleet_month_end_snapshot, rides, columns)) == [
        (march_date(31), "Economy", 1, 1, 0),
        (march_date(31), "Unknown", 1, 1, 0),
        (date(2025, 4, 30), "Economy", 2, 0, 1),
    ]


def test_restates_only_days_changed_by_late_events(report):
    late_arrival = {"ingest_ts": timestamp_at(days=1)}
    rides = [
        make_completed_ride("a", 0, 0.1),
        make_completed_ride("a", 0, 0.3, **late_arrival),
        make_completed_ride("b", -MINUTES_PER_DAY, 5.0),
    ]
    rides += [make_completed_ride("c", -2 * MINUTES_PER_DAY, 2.0, **late_arrival)]
    columns = "booking_date reported_rides rides revenue_change"
    actual = report(
        reports.revenue_restatement, rides, columns, closed_on=march_date(8)
    )
    assert sorted(actual) == [(march_date(6), 0, 1, 2.0), (march_date(8), 1, 1, 0.2)]


def test_volume_alerts_flag_outage_visible_only_in_overall_total(report):
    rides = [
        make_ride(f"r{day}-{city}", day * MINUTES_PER_DAY, pickup_city_id=city)
        for day in range(16)
        for city in range(12 if day != 14 else 0)
    ]
    columns = "pickup_city_id booking_date rides usual_rides alert"
    actual = report(
        quality.quality_volume_alerts,
        rides,
        columns,
        start_date=march_date(8),
        end_date=march_date(23),
    )
    assert actual == [(None, march_date(22), 0, 12, "drop")]


def test_volume_alerts_flag_outage_in_sample_data(spark, sample_dir):
    alerts_df = quality.quality_volume_alerts(spark, sample_dir)
    assert (
        alerts_df.filter("booking_date = DATE '2025-02-11' AND alert = 'drop'").count()
        >= 1
    )
