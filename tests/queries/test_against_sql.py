"""Check that every query avoids cross joins and matches its reference SQL, where available."""

import pytest

from farelake.queries.expected import load_expected_sql, has_expected_sql
from farelake.queries.listing import get_all_queries
from tests.comparison import assert_same_table, get_executed_plan, run_sql

QUERIES = get_all_queries()
ORDERED_QUERIES = {"daily_trend", "ride_funnel", "rider_cohorts", "pickup_hotspots"}
SIZE_ADAPTIVE_QUERIES = [
    "dashboard_refresh",
    "dim_passenger_late_merge",
    "fact_change_feed",
    "linked_rider_accounts",
    "pickup_dense_zones",
    "silver_obt",
    "rides_point_in_time",
    "dimension_attribute_changes",
    "driver_shifts",
    "driver_empty_legs",
    "city_pickup_hotspots",
    "late_event_report",
    "ride_status_transitions",
    "stream_offset_gaps",
    "quality_rule_metrics",
    "quality_referential_integrity",
    "fact_name_restatement",
]

pytestmark = pytest.mark.concurrent


def assert_query_matches_sql(spark, query_name: str, data_dir: str) -> None:
    result_df = QUERIES[query_name](spark, data_dir)
    assert "CartesianProduct" not in get_executed_plan(
        result_df
    ) and "NestedLoopJoin" not in get_executed_plan(result_df)
    actual = result_df.toArrow()
    if has_expected_sql(query_name):
        assert_same_table(
            actual,
            run_sql(load_expected_sql(query_name), data_dir),
            ordered=query_name in ORDERED_QUERIES,
        )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", SIZE_ADAPTIVE_QUERIES)
def test_matches_sql_with_large_table_strategy(spark, odd_dir, nothing_is_small, name):
    assert_query_matches_sql(spark, name, odd_dir)
