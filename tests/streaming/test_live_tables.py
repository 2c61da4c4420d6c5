"""Stored tables end up identical regardless of input batching, arrival order and interruptions."""

import random
from collections import Counter
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from farelake.functions.numbers import aggregate_columns
from farelake.queries import live
from farelake.queries.expected import load_expected_sql
from farelake.queries.listing import get_all_queries
from farelake.sources.dataset import Dataset
from farelake.storage.loads import LoadLog
from farelake.streaming import state
from farelake.streaming.intake import DeadLetterRouter
from tests.builders import (
    CANCELLED,
    COMPLETED,
    InputTables,
    timestamp_at,
    make_dataframe,
    make_event_log_rows,
    make_message,
    make_ride,
)
from tests.comparison import assert_same_table, count_row_occurrences, run_sql
from tests.odd_tables import generate_edge_case_tables

RESUMABLE_QUERIES = [
    "rides_staging_fan_in",
    "fact_rides",
    "fact_rides_merge",
    "change_feed_revenue",
    "dim_passenger_late_merge",
    "silver_rule_outcomes",
    "dim_driver",
    "dim_vehicle",
    "stream_dead_letters",
    "stream_dedupe_messages",
    "stream_city_demand_windows",
    "stream_surge_sliding_windows",
    "stream_rider_sessions",
    "stream_booking_pickup_match",
    "stream_stalled_rides",
    "stream_live_funnel",
    "stream_daily_revenue",
]

pytestmark = pytest.mark.concurrent


@pytest.fixture
def after(spark, tmp_path):
    """Return a function that appends input and reruns a query against the same storage."""

    def run(query, tmp_path, **new_inputs):
        return query(
            spark,
            InputTables(**new_inputs).write(tmp_path / "input"),
            f"{tmp_path}/tables",
        )

    return partial(run, tmp_path=tmp_path)


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_interrupted_runs_with_late_data_match_single_run(
    spark, tmp_path, odd_dir, interrupter, name
):
    full_input = generate_edge_case_tables()
    rng = random.Random(name)

    def split_into_batches(rows: list[dict], arrival_col: str) -> list[list[dict]]:
        """Split rows into three batches by arrival time, assigning every fourth row at random."""
        batches = [[], [], []]
        for index, row in enumerate(sorted(rows, key=lambda row: row[arrival_col])):
            batches[3 * index // len(rows) if index % 4 else rng.randrange(3)].append(
                row
            )
        return batches

    input_batches = zip(
        split_into_batches(full_input.events, "ingest_ts"),
        split_into_batches(full_input.messages, "msg_timestamp"),
    )
    for (events, messages), interrupt_at_write in zip(input_batches, [3, 7, 4]):
        data_dir = replace(full_input, events=events, messages=messages).write(
            tmp_path / "input"
        )
        run = partial(
            get_all_queries()[name], spark, data_dir, folder=f"{tmp_path}/tables"
        )
        interrupter.stops(run, tmp_path, interrupt_at_write)
        if interrupt_at_write == 3 and name.endswith(("_merge", "feed_revenue")):
            run()
    assert_same_table(run(), run_sql(load_expected_sql(name), odd_dir))


def test_late_booking_merges_two_sessions_across_midnight(after):
    def make_booking(offset: int, minute: int) -> dict:
        return make_message(
            offset, make_ride(f"r{offset}", minute, passenger_id="p"), arrived=60
        )

    columns = ("first_booking", "last_booking", "rides")
    separate_df = after(
        live.stream_rider_sessions, messages=[make_booking(0, -40), make_booking(1, 20)]
    )
    assert count_row_occurrences(separate_df, *columns) == Counter(
        [
            (timestamp_at(-40), timestamp_at(-40), 1),
            (timestamp_at(20), timestamp_at(20), 1),
        ]
    )
    merged_df = after(live.stream_rider_sessions, messages=[make_booking(2, -10)])
    assert count_row_occurrences(merged_df, *columns) == Counter(
        [(timestamp_at(-40), timestamp_at(20), 3)]
    )


def test_pending_request_is_matched_in_later_run_across_midnight(after):
    pickup = make_ride("r", driver_id="d", pickup_timestamp=timestamp_at())
    unmatched_df = after(
        live.stream_booking_pickup_match,
        messages=[make_message(0, make_ride("r"), -30)],
    )
    assert count_row_occurrences(
        unmatched_df, "request_offset", "pickup_offset"
    ) == Counter([(0, None)])
    pickups = [make_message(1, pickup, 30), make_message(2, pickup, 30.001)]
    matched_df = after(live.stream_booking_pickup_match, messages=pickups)
    assert count_row_occurrences(
        matched_df, "request_offset", "pickup_offset"
    ) == Counter([(0, 1)])


def test_alert_is_retracted_when_message_closes_or_reactivates_ride(after):
    ride_ids = ["closed", "revived", "silent"]
    initial_messages = [
        make_message(offset, make_ride(ride_id))
        for offset, ride_id in enumerate(ride_ids)
    ]
    assert after(
        live.stream_stalled_rides,
        messages=[*initial_messages, make_message(3, None, 120)],
    ).isEmpty()
    alerts_df = after(live.stream_stalled_rides, messages=[make_message(4, None, 121)])
    assert count_row_occurrences(alerts_df, "ride_id") == Counter(zip(ride_ids))
    cancellation = make_ride("closed", ride_status_id=CANCELLED)
    late_messages = [
        make_message(5, cancellation, -5),
        make_message(6, make_ride("revived"), 9),
    ]
    assert count_row_occurrences(
        after(live.stream_stalled_rides, messages=late_messages), "ride_id"
    ) == {("silent",): 1}


def test_revenue_is_reassigned_when_ride_date_and_city_change(after):
    completed_fields = {"ride_status_id": COMPLETED, "total_fare": 0.1}
    original_event, updated_event = make_event_log_rows(
        make_ride("r", 0, **completed_fields),
        make_ride("r", 60 * 24 * 31, pickup_city_id=2, **completed_fields),
    )
    after(live.stream_daily_revenue, events=[original_event])
    totals_df = after(live.stream_daily_revenue, events=[updated_event])
    assert count_row_occurrences(totals_df) == Counter(
        [(timestamp_at(days=31).date(), 2, 1, 1, 0, 0.1, 0.0)]
    )


def test_every_message_is_accepted_or_dead_lettered_with_raw_payload(
    spark, tmp_path, odd_dir
):
    dataset = Dataset(spark, odd_dir)
    router = DeadLetterRouter(spark, str(tmp_path))
    router.update(dataset.message_stream())
    position_cols = ("partition", "offset")
    message_cols = dataset.messages().columns
    routed_counts = count_row_occurrences(
        router.accepted(), *position_cols
    ) + count_row_occurrences(router.read(), *position_cols)
    assert routed_counts == count_row_occurrences(dataset.messages(), *position_cols)
    assert count_row_occurrences(router.read(), *message_cols) < count_row_occurrences(
        dataset.messages(), *message_cols
    )


def test_published_hour_is_final_and_late_events_are_reported(after):
    columns = (
        "hour_start",
        "bookings",
        "counted_events",
        "late_events",
        "premature_events",
    )
    first_batch = [
        make_message(0, make_ride("a", 5), 6),
        make_message(1, make_ride("a", 5), 179),
        make_message(2, make_ride("late", 5), 180),
        make_message(3, make_ride("b", 185), 186),
        make_message(4, make_ride("wrong clock", 600_000), 187),
    ]
    hourly_df = after(live.stream_watermark_drops, messages=first_batch)
    premature_row = (timestamp_at(600_000), None, None, 0, 1)
    assert set(count_row_occurrences(hourly_df, *columns)) == {
        (timestamp_at(0), 1, 2, 1, 0),
        premature_row,
    }

    second_batch = [
        make_message(5, make_ride("held up", 7), 8),
        make_message(6, make_ride("c", 190), 191),
    ]
    hourly_df = after(
        live.stream_watermark_drops,
        messages=[*second_batch, make_message(7, make_ride("d", 400), 400)],
    )
    empty_hours = {(timestamp_at(60), 0, 0, 0, 0), (timestamp_at(120), 0, 0, 0, 0)}
    assert set(count_row_occurrences(hourly_df, *columns)) == {
        (timestamp_at(0), 1, 2, 2, 0),
        (timestamp_at(180), 2, 2, 0, 0),
        premature_row,
        *empty_hours,
    }


def test_every_hour_closed_by_broker_time_is_published_with_a_count(after):
    on_time_messages = [
        make_message(0, make_ride("a", 5), 6),
        make_message(1, make_ride("b", 65), 66),
    ]
    late_messages = [
        make_message(2, make_ride("a", 5), 900),
        make_message(3, make_ride("old", -600), 900),
    ]
    hourly_df = after(
        live.stream_watermark_drops, messages=on_time_messages + late_messages
    )
    empty_hours = [(timestamp_at(60 * hour), 0, 0) for hour in range(2, 13)]
    expected = [
        (timestamp_at(-600), 0, 1),
        (timestamp_at(0), 1, 1),
        (timestamp_at(60), 1, 0),
        *empty_hours,
    ]
    assert count_row_occurrences(
        hourly_df, "hour_start", "bookings", "late_events"
    ) == Counter(expected)


def test_extreme_fare_is_summed_and_corrected_without_precision_loss(after):
    fares = [("r", 1e30), ("other", 10.01), ("r", 0.02)]
    events = make_event_log_rows(
        *(
            make_ride(ride_id, ride_status_id=COMPLETED, total_fare=fare)
            for ride_id, fare in fares
        )
    )
    assert count_row_occurrences(
        after(live.stream_daily_revenue, events=events[:2]), "revenue"
    ) == {(1e30,): 1}
    assert count_row_occurrences(
        after(live.stream_daily_revenue, events=events[2:]), "revenue"
    ) == {(10.03,): 1}


def test_ride_state_is_compacted_to_limit_log_growth(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(state, "_LOADS_PER_COMPACTION", 2)
    log = LoadLog(spark, f"{tmp_path}/states", key="key")
    for batch_id in range(5):
        batch_df = make_dataframe(spark, "key string, value int", [("k", batch_id)])
        changes_df = state.compute_summary_changes(
            log, f"load-{batch_id}", batch_df, aggregate_columns(F.max, "value")
        )
    assert count_row_occurrences(changes_df, "sign", "value") == Counter(
        [(-1, 3), (1, 4)]
    )
    assert count_row_occurrences(log.read(), "value") == Counter([(3,), (4,)])
