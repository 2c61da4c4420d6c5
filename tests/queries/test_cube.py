"""Test the dashboard slicer cube on synthetic rides."""

from farelake.queries.dashboards import slicer_cube
from farelake.queries.expected import load_expected_sql
from tests.builders import (
    CANCELLED,
    COMPLETED,
    InputTables,
    make_event_log_rows,
    make_ride,
)
from tests.comparison import assert_same_table, get_executed_plan, run_sql


def test_passenger_counts_are_exact_without_grouping_by_passenger_per_subtotal(
    spark, tmp_path
):
    rides = [
        make_ride(
            f"r{n}",
            97 * n,
            passenger_id=["frequent", None, f"p{n % 40}"][n % 3],
            pickup_city_id=n % 2 + 1,
            payment_method_id=n % 5,
            vehicle_type_id=n % 7,
            ride_status_id=COMPLETED if n % 11 else CANCELLED,
            total_fare=n / 100,
        )
        for n in range(300)
    ]
    data_dir = InputTables(
        make_event_log_rows(*rides, make_ride("nobody, nowhere"))
    ).write(tmp_path)
    cube_df = slicer_cube(spark, data_dir)
    post_rollup_plan = get_executed_plan(cube_df).partition("Generate explode")[0]
    assert "keys=[passenger_id" not in post_rollup_plan
    assert_same_table(cube_df, run_sql(load_expected_sql("slicer_cube"), data_dir))
