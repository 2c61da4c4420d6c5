from collections import Counter
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from farelake.analytics.dashboard import DashboardFilters, ride_funnel
from farelake.functions.time import Period
from farelake.plans import star as derived_star
from farelake.plans.bronze import Bronze
from farelake.plans.gold import Gold
from farelake.plans.silver import Silver
from farelake.quality.enforcement import QualityGate
from farelake.queries import dashboards, star
from farelake.queries.expected import load_expected_sql
from farelake.sources.dataset import Dataset
from tests.builders import (
    MAPS,
    InputTables,
    as_json,
    timestamp_at,
    write_landing_files,
    make_event_log_rows,
    map_files,
    make_ride,
)
from tests.comparison import (
    assert_same_table,
    count_row_occurrences,
    get_executed_plan,
    collect_records,
    run_sql,
)

pytestmark = pytest.mark.concurrent


def test_schema_is_inferred_per_reference_file(spark, tmp_path):
    records = [
        {"city_id": 1, "tax": 1, "open": True, "zone": 1, "a.b c": None},
        {"city_id": None, "tax": 0.5, "zone": "north", "City_ID": 2},
    ]
    files = {
        "map_cities.json": as_json(records),
        "map_vehicle_makes.json": '[{"cut": 1}, {',
    }
    bronze = Bronze(spark, f"{tmp_path}/bronze")
    bronze.load_maps(write_landing_files(tmp_path / "first", map_files(MAPS)))
    bronze.load_maps(write_landing_files(tmp_path / "second", files))
    assert dict(bronze.map_table("map_cities").read().dtypes) == {
        **{"city_id": "bigint", "tax": "double", "open": "boolean"},
        **{"zone": "string", "a.b c": "string", "City_ID_1": "bigint"},
    }
    assert bronze.map_table("map_vehicle_makes").read().isEmpty()
    assert bronze.map_table("map_vehicle_types").read().count() == 1


def test_loads_unusual_column_and_file_names_and_joins_only_integral_ids(
    spark, tmp_path
):
    records = [
        {"ride_status_id": status_id, "ride_status": "x", "odd`${name}": 7}
        for status_id in (1.0, 2.5)
    ]
    bronze = Bronze(spark, f"{tmp_path}/bronze")
    silver = Silver(spark, f"{tmp_path}/silver")
    bronze.load_maps(
        write_landing_files(
            tmp_path / "maps", {"map_ride_statuses.JSON": as_json(records)}
        )
    )
    rides = make_event_log_rows(
        *(make_ride("r", ride_status_id=status_id) for status_id in (1, 2))
    )
    silver.update(
        Dataset(spark, InputTables(rides).write(tmp_path / "in")).event_stream(),
        bronze.maps(),
    )
    actual = count_row_occurrences(
        silver.rides.read(), "ride_status_id", "ride_status", "odd`${name}"
    )
    assert actual == Counter([(1, "x", 7), (2, None, None)])


def test_completed_backfill_does_not_land_history_again(spark, tmp_path):
    landing_dirs = iter(
        [
            write_landing_files(
                tmp_path / "history", {"rides.json": as_json([make_ride("r")])}
            )
        ]
    )
    for _ in range(2):
        Bronze(spark, f"{tmp_path}/bronze").stage_history(lambda: next(landing_dirs))


def test_dashboard_computes_latest_rides_once(spark, odd_dir, monkeypatch):
    latest_rides_spy = Mock(wraps=derived_star.latest_rides)
    monkeypatch.setattr(derived_star, "latest_rides", latest_rides_spy)
    for query in (dashboards.rides_detail, dashboards.pickup_hotspots):
        latest_rides_spy.reset_mock()
        assert "hashpartitioning(ride_id" not in get_executed_plan(
            query(spark, odd_dir)
        )
        assert latest_rides_spy.call_count == 1


def test_glob_patterns_separate_reference_and_history_files(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "in",
        map_files(MAPS) | {"bulk_rides.json": as_json([make_ride("r")])},
    )
    bronze = Bronze(spark, f"{tmp_path}/bronze")
    bronze.load_history(f"{landing_dir}/bulk_*.json")
    assert bronze.load_maps(f"{landing_dir}/map_*.json").keys() == MAPS.keys()
    with pytest.raises(ValueError, match="bulk_rides"):
        bronze.load_maps(landing_dir)
    assert count_row_occurrences(bronze.bulk_rides.read(), "ride_id", "file_name") == {
        ("r", "bulk_rides.json"): 1
    }


def test_each_named_backfill_is_staged_once(spark, tmp_path):
    bronze = Bronze(spark, f"{tmp_path}/bronze")
    for name in ("spring", "autumn", "spring"):
        bronze.stage_history(
            write_landing_files(
                tmp_path / name, {"rides.json": as_json([make_ride(name)])}
            ),
            name,
        )
    assert count_row_occurrences(bronze.staging.read(), "ride_id") == {
        ("spring",): 1,
        ("autumn",): 1,
    }


def test_silver_schema_evolution_adds_reference_columns_and_preserves_types(
    spark, tmp_path
):
    bronze = Bronze(spark, f"{tmp_path}/bronze")
    silver = Silver(spark, f"{tmp_path}/silver")
    for name, extra_columns in {
        "before": {},
        "number": {"tier": 1},
        "text": {"tier": "2"},
    }.items():
        data_dir = InputTables(
            make_event_log_rows(make_ride(name, ride_status_id=1))
        ).write(tmp_path / "input")
        bronze.load_maps(
            write_landing_files(tmp_path / name, map_files(MAPS, **extra_columns))
        )
        silver.update(Dataset(spark, data_dir).event_stream(), bronze.maps())
    tiers = count_row_occurrences(silver.rides.read(), "ride_id", "tier")
    assert tiers == Counter([("before", None), ("number", 1), ("text", 2)])


def test_fact_table_is_clustered_and_date_filter_prunes_partitions(
    spark, tmp_path, odd_dir
):
    star.fact_clustered_layout(spark, odd_dir, str(tmp_path))
    booking_date = timestamp_at().date()
    for path in tmp_path.glob("fact_rides_snapshot/*/*.parquet"):
        city_ids = [
            city_id or 0
            for city_id in pq.ParquetFile(path).read()["pickup_city_id"].to_pylist()
        ]
        assert city_ids == sorted(city_ids)
        if path.parent.name != f"booking_date={booking_date}":
            # Corrupted on purpose: the query below fails if it opens this file.
            path.write_bytes(b"unreadable")
    funnel_df = ride_funnel(
        Gold(spark, str(tmp_path)).snapshot.read(), Period(booking_date, booking_date)
    )
    assert funnel_df.first().rides > 0


def test_report_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, odd_dir
):
    plan = get_executed_plan(dashboards.ride_funnel(spark, odd_dir))
    assert "passenger_name" not in plan and "pickup_latitude" not in plan
    assert "row_number(), 1, Partial" in plan


def test_rides_detail_matches_sql_without_broadcast_joins(
    spark, odd_dir, nothing_is_small
):
    detail_df = dashboards.rides_detail(spark, odd_dir)
    assert "Broadcast" not in get_executed_plan(detail_df)
    assert_same_table(detail_df, run_sql(load_expected_sql("rides_detail"), odd_dir))


def test_unset_filter_matches_all_rows_and_empty_filter_matches_none(spark):
    df = spark.sql("VALUES ('Velmora'), (NULL) AS rides(pickup_city)")
    counts = [
        DashboardFilters(cities).apply(df).count() for cities in (None, ["Velmora"], [])
    ]
    assert counts == [2, 1, 0]


def test_clean_and_quarantined_events_reconcile_with_input(spark, tmp_path, odd_dir):
    events_df = Dataset(spark, odd_dir).events()
    quality_gate = QualityGate(spark, str(tmp_path))
    quarantined_rows = count_row_occurrences(
        quality_gate.quarantine_invalid(events_df), *events_df.columns
    )
    clean_rows = count_row_occurrences(quality_gate.table("clean_events").read())
    assert clean_rows + quarantined_rows == count_row_occurrences(events_df)
    [counts] = collect_records(quality_gate.table("quarantine_counts").read())
    assert (counts["kept"], counts["dropped"]) == (
        clean_rows.total(),
        quarantined_rows.total(),
    )

    warnings_df = quality_gate.warn_of_early_pickups(events_df)
    assert (
        count_row_occurrences(quality_gate.table("clean_events").read()) == clean_rows
    )
    [counts] = collect_records(quality_gate.table("pickup_warnings_counts").read())
    assert counts["pickup_not_before_booking_failed"] == warnings_df.count() > 0
