from dataclasses import replace

import pytest

from farelake.plans.catalog import register_tables
from farelake.plans.dimensions import PROFILES
from farelake.plans.lakehouse import Lakehouse, Sources
from farelake.queries.expected import compose_sql, load_expected_sql
from farelake.schema import MESSAGE_TYPES
from farelake.sources.feed import TableFeed
from tests.builders import (
    MAPS,
    InputTables,
    as_json,
    timestamp_at,
    append_parquet_file,
    write_landing_files,
    map_files,
    make_message,
    make_ride,
)
from tests.comparison import assert_same_table, count_row_occurrences, run_sql
from tests.odd_tables import generate_edge_case_tables

pytestmark = pytest.mark.concurrent


def make_sources(tables: InputTables, folder) -> Sources:
    return Sources(
        write_landing_files(folder / "maps", tables.new_maps),
        write_landing_files(folder / "history", tables.history),
        TableFeed(append_parquet_file(folder / "feed", MESSAGE_TYPES, tables.messages)),
    )


def test_interrupted_and_repeated_runs_match_single_run(
    spark, tmp_path, odd_dir, interrupter
):
    full_input = generate_edge_case_tables()
    lakehouse = Lakehouse(spark, f"{tmp_path}/lakehouse")
    sources = make_sources(
        replace(full_input, messages=full_input.messages[0::2]), tmp_path
    )
    assert interrupter.stops(lambda: lakehouse.run(sources), tmp_path, at_write=20)
    lakehouse.run(sources)
    append_parquet_file(tmp_path / "feed", MESSAGE_TYPES, full_input.messages[1::2])
    assert interrupter.stops(lambda: lakehouse.run(sources), tmp_path, at_write=45)
    lakehouse.run(sources)
    fact_files = set(lakehouse.gold.rides().inputFiles())
    lakehouse.run(sources)

    assert set(lakehouse.gold.rides().inputFiles()) == fact_files
    assert_same_table(
        lakehouse.inventory(), run_sql(load_expected_sql("lakehouse_full_run"), odd_dir)
    )
    dimension_histories = {
        profile.table: lakehouse.gold.versions(profile) for profile in PROFILES
    }
    for table_name, df in {
        "fact_rides": lakehouse.gold.rides(),
        **dimension_histories,
    }.items():
        expected_sql = compose_sql(
            f"-- uses: landed_rides, {table_name}\nFROM {table_name}"
        )
        assert_same_table(df, run_sql(expected_sql, odd_dir))


def test_renamed_city_is_backfilled_only_by_completed_full_refresh(spark, tmp_path):
    lakehouse = Lakehouse(spark, f"{tmp_path}/lakehouse", gold_tables=["fact_rides"])

    def get_pickup_cities() -> dict[str, str]:
        register_tables(lakehouse, prefix="refresh_")
        rides_df = spark.table("refresh_gold.fact_rides")
        return dict(
            count_row_occurrences(rides_df, "ride_id", "pickup_city_name").elements()
        )

    def interrupt_after_silver(layer: str) -> None:
        if layer == "silver":
            raise InterruptedError

    initial_input = InputTables(
        history={"old.json": as_json([make_ride("old", pickup_city_id=1)])}
    )
    lakehouse.run(make_sources(initial_input, tmp_path))
    assert get_pickup_cities() == {"old": "Velmora"}

    updated_maps = map_files(MAPS | {"map_cities": [(1, "New Velmora")]}, tier=1)
    incremental_input = InputTables(
        messages=[make_message(0, make_ride("new", 9000, pickup_city_id=1))],
        new_maps=updated_maps,
    )
    sources = make_sources(incremental_input, tmp_path)
    lakehouse.run(sources)
    with pytest.raises(InterruptedError):
        replace(lakehouse, on_layer=interrupt_after_silver).run(
            sources, full_refresh=True
        )
    assert get_pickup_cities() == {"old": "Velmora", "new": "New Velmora"}
    assert "tier" in spark.table("refresh_silver.silver_obt").columns

    lakehouse.run(sources, full_refresh=True)
    lakehouse.run(sources)
    assert get_pickup_cities() == {"old": "New Velmora", "new": "New Velmora"}
    for table_name in ("refresh_bronze.rides_staging", "refresh_silver.silver_obt"):
        assert spark.table(table_name).count() == 2
    assert spark.catalog.getTable("refresh_gold.fact_rides").description.startswith(
        "Each ride"
    )


def test_run_records_dropped_row_and_warning_counts(spark, tmp_path):
    rides = [
        make_ride(None, total_fare=-1.0),
        make_ride("refund", total_fare=-1.0, pickup_city_id=99),
        make_ride("early", pickup_timestamp=timestamp_at(-1), pickup_city_id=1),
        make_ride("orphan", dropoff_city_id=99, total_fare=0.0),
    ]
    duplicate_key_maps = map_files(MAPS | {"map_cities": [(1, "Velmora")] * 2})
    lakehouse = Lakehouse(spark, f"{tmp_path}/lakehouse", gold_tables=[])
    sources = make_sources(
        InputTables(
            history={"rides.json": as_json(rides)}, new_maps=duplicate_key_maps
        ),
        tmp_path,
    )
    lakehouse.run(sources)
    lakehouse.run(sources)
    [counts] = map(lakehouse.silver.rides.counts, lakehouse.silver.rides.loads())
    assert {
        metric: count
        for metric, count in counts.items()
        if count and not metric.endswith("passed")
    } == {
        **{
            "rows_written": 3,
            "checked": 4,
            "kept": 2,
            "dropped": 2,
            "ride_id_not_null_failed": 1,
        },
        **{"total_fare_not_negative_failed": 2, "total_fare_not_negative_unknown": 1},
        **{
            "pickup_not_before_booking_failed": 1,
            "pickup_not_before_booking_unknown": 1,
        },
        "map_keys_known_failed": 1,
    }
    assert count_row_occurrences(lakehouse.silver.rides.read(), "ride_id") == {
        ("early",): 2,
        ("orphan",): 1,
    }
