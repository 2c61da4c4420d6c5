"""Test exactly-once processing of change feeds and logged counts when any write is interrupted."""

from collections import Counter
from functools import partial

import pytest

from farelake.plans.gold import Gold
from farelake.queries import live, quality, star
from farelake.queries.inputs import enrich_events
from farelake.sources.dataset import Dataset
from farelake.storage.scratch import materialize
from farelake.streaming.fact_history import FactHistoryJob
from farelake.streaming.ride_state import ChangeFeedRevenue
from tests.builders import (
    COMPLETED,
    InputTables,
    make_event_log_rows,
    make_message,
    make_ride,
)
from tests.comparison import count_row_occurrences

WRITES_PER_MERGE = 9

pytestmark = pytest.mark.concurrent


@pytest.fixture(scope="module")
def states(spark, tmp_path_factory) -> list:
    """Return four successive loads for one ride; the third leaves the ride unchanged."""
    events = make_event_log_rows(
        *(
            make_ride("r", ride_status_id=COMPLETED, total_fare=fare)
            for fare in (4, 10, 10, 12)
        )
    )
    dataset = Dataset(
        spark, InputTables(events).write(tmp_path_factory.mktemp("states"))
    )
    enriched_df = materialize(enrich_events(dataset, dataset.events()))
    return [enriched_df.filter(f"ingest_seq = {ingest_seq}") for ingest_seq in range(4)]


@pytest.mark.parametrize(
    "write", [WRITES_PER_MERGE - 1, WRITES_PER_MERGE, WRITES_PER_MERGE + 1]
)
def test_consumer_running_between_merge_attempts_counts_load_once(
    spark, tmp_path, interrupter, states, write
):
    gold = Gold(spark, f"{tmp_path}/gold", change_feed=True)
    consumer = ChangeFeedRevenue(spark, f"{tmp_path}/revenue")
    gold.merge_rides("first", states[0])
    merge = partial(gold.merge_rides, "second", states[1])
    interrupted = interrupter.stops(merge, tmp_path, write)
    assert interrupted == (write <= WRITES_PER_MERGE)
    for expected_revenue in (4 if interrupted else 10, 10):
        consumer.update(gold.fact.feed)
        assert count_row_occurrences(consumer.read(), "rides", "revenue") == {
            (1, expected_revenue): 1
        }
        merge()


def test_fact_history_records_every_published_version_regardless_of_batching(
    spark, tmp_path, interrupter, states
):
    gold = Gold(spark, f"{tmp_path}/gold", change_feed=True)
    history = FactHistoryJob(spark, f"{tmp_path}/history")
    gold.merge_rides("z", states[0])
    history.update(gold.fact.feed)
    for load_id, state_df in zip("yxw", states[1:]):
        gold.merge_rides(load_id, state_df)
    assert interrupter.stops(
        partial(history.update, gold.fact.feed), tmp_path, at_write=6
    )
    history.update(gold.fact.feed)
    expected = [(0, 1, "insert", 4), (1, 3, "update", 10), (3, None, "update", 12)]
    assert count_row_occurrences(
        history.read(), "from_load", "to_load", "change_type", "total_fare"
    ) == Counter(expected)


def test_load_report_records_each_delivery_once_with_change_counts(
    spark, tmp_path, states
):
    gold = Gold(spark, str(tmp_path))
    for delivery_number in (0, 1, 1):
        gold.merge_delivery(delivery_number, states[delivery_number])
    report_df = (
        gold.load_report.read().filter("table_name = 'fact_rides'").drop("table_name")
    )
    assert count_row_occurrences(report_df) == Counter(
        [(0, 1, 0, 0, 1, 1), (1, 0, 1, 0, 1, 1)]
    )


def test_change_feed_accumulates_across_deliveries(spark, tmp_path):
    for offset, ride_id in enumerate("ab"):
        data_dir = InputTables(
            messages=[make_message(offset, make_ride(ride_id))]
        ).write(tmp_path / "input")
        changes_df = star.fact_change_feed(spark, data_dir, f"{tmp_path}/tables")
    assert count_row_occurrences(changes_df, "change_type", "ride_id") == Counter(
        [("insert", "a"), ("insert", "b")]
    )


@pytest.mark.parametrize("write", range(1, 7))
def test_counts_are_logged_exactly_once_after_interruption_at_any_write(
    spark, tmp_path, interrupter, write
):
    rides = [make_ride("kept"), make_ride(None), make_ride("refund", total_fare=-1.0)]
    data_dir = InputTables(
        make_event_log_rows(*rides), [make_message(*x) for x in enumerate(rides)]
    ).write(tmp_path / "in")
    run_rule_outcomes = partial(
        quality.silver_rule_outcomes, spark, data_dir, f"{tmp_path}/silver"
    )
    run_progress_log = partial(
        live.flow_progress_log, spark, data_dir, f"{tmp_path}/bronze"
    )
    assert interrupter.stops(run_rule_outcomes, tmp_path, write)
    assert count_row_occurrences(
        run_rule_outcomes().filter("layer = 'bronze'"), "checked", "failed"
    ) == {(3, 1): 2}
    assert interrupter.stops(run_progress_log, tmp_path, 6 + write)
    totals_df = (
        run_progress_log()
        .filter("flow = 'valid_rides'")
        .groupBy("entry")
        .sum("rows_read", "rows_dropped")
    )
    assert count_row_occurrences(totals_df) == Counter([("batch", 3, 2), ("run", 3, 2)])
