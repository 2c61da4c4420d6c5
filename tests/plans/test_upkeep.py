"""Tests for compaction, PII erasure, dead-letter replay and the quality ledger. All personal data and malformed messages are synthetic."""

from collections import Counter
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest

from farelake.plans.catalog import register_tables
from farelake.plans.dimensions import PASSENGER, VEHICLE
from farelake.plans.lakehouse import Lakehouse
from farelake.quality.validation import ValidationError, require_same_rows
from farelake.storage.compaction import (
    compact,
    count_data_files,
    list_superseded_folders,
)
from farelake.storage.loads import LoadLog
from tests.builders import (
    MAPS,
    InputTables,
    as_json,
    timestamp_at,
    make_dataframe,
    map_files,
    make_message,
    make_ride,
)
from tests.comparison import count_row_occurrences, collect_records
from tests.plans.test_lakehouse import make_sources

REQUEST_SCHEMA = "request_id bigint, passenger_id string, requested_at timestamp"
REPAIR_SCHEMA = "repair_id bigint, partition int, offset bigint, value binary"

pytestmark = pytest.mark.concurrent


def retry_with_injected_failures(interrupter, job, folder, every: int) -> None:
    """Retry a job until it succeeds, injecting a failure `every` writes later on each attempt."""
    fail_at_write = every
    while interrupter.stops(job, folder, fail_at_write):
        fail_at_write += every
    assert fail_at_write > every


def test_compaction_preserves_rows_without_triggering_reprocessing(
    spark, tmp_path, interrupter
):
    lakehouse = Lakehouse(spark, f"{tmp_path}/lakehouse", gold_tables=["fact_rides"])

    def run_batch(batch_id: int) -> None:
        rides = [
            make_ride(ride_id, total_fare=float(batch_id))
            for ride_id in ("changing", f"r{batch_id}")
        ]
        messages = [
            make_message(2 * batch_id + i, ride) for i, ride in enumerate(rides)
        ]
        lakehouse.run(make_sources(InputTables(messages=messages), tmp_path))

    def collect_table_rows() -> list[Counter]:
        return [
            Counter(map(str, collect_records(table.read())))
            for table in lakehouse.growing_tables()
        ]

    run_batch(0)
    run_batch(1)
    rows_before = collect_table_rows()
    retry_with_injected_failures(interrupter, lakehouse.compact, tmp_path, every=6)
    assert collect_table_rows() == rows_before
    assert [count_data_files(table) for table in lakehouse.growing_tables()] == [1] * 4
    paths_before = set(tmp_path.rglob("*"))
    lakehouse.compact()
    assert set(tmp_path.rglob("*")) == paths_before

    run_batch(2)
    register_tables(lakehouse, prefix="compacted_")
    expected_fares = Counter([("changing", 2), ("r0", 0), ("r1", 1), ("r2", 2)])
    for rides_df in (lakehouse.gold.rides(), spark.table("compacted_gold.fact_rides")):
        assert (
            count_row_occurrences(rides_df, "ride_id", "total_fare") == expected_fares
        )
    assert lakehouse.silver.rides.read().count() == 6
    assert lakehouse.gold.fact.feed.read().count() == 8


def test_compaction_skips_large_files_and_preserves_load_lineage(spark, tmp_path):
    load_log = LoadLog(spark, f"{tmp_path}/log")
    for load_id, row_count in {"large": 50_000, "a": 2, "b": 3}.items():
        load_log.append(load_id, spark.range(row_count, numPartitions=1))
    assert compact(load_log, file_bytes=100_000) == ["a", "b"]
    assert [load_log.read_load(load_id).count() for load_id in load_log.loads()] == [
        2,
        3,
        50_000,
    ]
    assert list_superseded_folders(load_log) == [
        load_log.folder_of("a"),
        load_log.folder_of("b"),
    ]
    with pytest.raises(ValidationError):
        require_same_rows(spark.range(3), spark.range(1, 4), "the copy")


def test_erasure_purges_pii_and_prevents_reingestion(spark, tmp_path, interrupter):
    def make_booking(minute: int, passenger_id: str) -> dict:
        pii_fields = {
            "passenger_name": f"{passenger_id}-name{minute}",
            "pickup_address": f"{passenger_id}-home",
        }
        location_fields = {
            "pickup_latitude": 12.3456 if passenger_id == "gone" else 1.0
        }
        return make_ride(
            f"{passenger_id}{minute}",
            minute,
            passenger_id=passenger_id,
            **pii_fields,
            **location_fields,
        )

    def read_parquet_as_text() -> str:
        paths = (tmp_path / "lakehouse").rglob("*.parquet")
        return "".join(str(pq.ParquetFile(path).read().to_pylist()) for path in paths)

    gold_tables = ["fact_rides", PASSENGER.table]
    lakehouse = Lakehouse(
        spark, f"{tmp_path}/lakehouse", gold_tables, keep_dead_letters=True
    )
    truncated_payload = as_json(make_booking(9, "gone")).encode()[:-1]
    initial_input = InputTables(
        messages=[
            make_message(0, make_booking(1, "gone")),
            make_message(1, truncated_payload),
        ],
        history={
            "old.json": as_json([make_booking(0, "gone"), make_booking(0, "stays")])
        },
    )
    lakehouse.run(make_sources(initial_input, tmp_path))
    requests_df = make_dataframe(
        spark,
        REQUEST_SCHEMA,
        [(1, "gone", timestamp_at()), (2, "STAYS", None), (3, None, timestamp_at())],
    )
    retry_with_injected_failures(
        interrupter, partial(lakehouse.erasure().erase, requests_df), tmp_path, every=13
    )
    assert (
        "gone-" not in read_parquet_as_text()
        and "12.3456" not in read_parquet_as_text()
    )
    paths_before = set(tmp_path.rglob("*"))
    lakehouse.erasure().erase(requests_df)
    assert set(tmp_path.rglob("*")) == paths_before

    incremental_input = InputTables(
        messages=[
            make_message(2, make_booking(2, "gone")),
            make_message(3, truncated_payload),
        ]
    )
    lakehouse.run(replace(make_sources(incremental_input, tmp_path), backfill="again"))
    assert (
        "gone-" not in read_parquet_as_text()
        and "12.3456" not in read_parquet_as_text()
    )
    versions = count_row_occurrences(
        lakehouse.gold.versions(PASSENGER),
        "passenger_name",
        "__START_AT",
        "effective_ts",
    )
    assert versions == Counter(
        [
            (None, timestamp_at(0), timestamp_at(2)),
            ("stays-name0", timestamp_at(0), timestamp_at(0)),
        ]
    )
    recorded_requests = count_row_occurrences(
        lakehouse.bronze.erased.requests.read(), "request_id", "matched"
    )
    assert recorded_requests == Counter([(1, True), (2, False), (3, False)])


def test_dead_letters_replay_once_and_unresolved_ones_can_be_retried(
    spark, tmp_path, interrupter
):
    def make_repair(repair_id: int, offset: int, ride: dict) -> tuple:
        return repair_id, 0, offset, as_json(ride).encode()

    lakehouse = Lakehouse(
        spark, f"{tmp_path}/lakehouse", ["fact_rides"], keep_dead_letters=True
    )
    payloads = [
        b"",
        *(make_ride("a", total_fare=fare) for fare in (5.0, -7.0)),
        b"{",
        make_ride(None),
        make_ride("newer"),
    ]
    lakehouse.run(
        make_sources(
            InputTables(messages=[make_message(*args) for args in enumerate(payloads)]),
            tmp_path,
        )
    )
    repairs = [
        make_repair(1, 0, make_ride("newer", total_fare=1.0)),
        make_repair(2, 2, make_ride(None)),
        make_repair(3, 2, make_ride("a", total_fare=7.0, rating=5.0)),
        make_repair(4, 2, make_ride("a", total_fare=8.0)),
        make_repair(5, 3, make_ride("b", total_fare=-1.0)),
        make_repair(6, 1, make_ride("sound")),
    ]
    replayer = lakehouse.replay
    retry_with_injected_failures(
        interrupter,
        partial(replayer.replay, make_dataframe(spark, REPAIR_SCHEMA, repairs)),
        tmp_path,
        17,
    )
    outcome_columns = (
        "offset",
        "outcome",
        "repair_id",
        "staged_events",
        "fact_change",
        "changed_columns",
    )
    unchanged_outcomes = [
        (0, "replayed", 1, 2, "none", None),
        (2, "replayed", 3, 3, "update", "rating,total_fare"),
        (4, "no_repair", *[None] * 4),
    ]
    rejected_outcome = (3, "still_rejected", *[None] * 4)
    assert count_row_occurrences(replayer.outcomes.read(), *outcome_columns) == Counter(
        [*unchanged_outcomes, rejected_outcome]
    )

    repairs += [make_repair(7, 3, make_ride("b")), make_repair(0, 2, make_ride("c"))]
    replayer.replay(make_dataframe(spark, REPAIR_SCHEMA, repairs))
    inserted_outcome = (3, "replayed", 7, 1, "insert", None)
    assert count_row_occurrences(replayer.outcomes.read(), *outcome_columns) == Counter(
        [*unchanged_outcomes, inserted_outcome]
    )
    fares = count_row_occurrences(lakehouse.gold.rides(), "ride_id", "total_fare")
    assert fares == Counter([("a", 7), ("b", None), ("newer", None)])


def test_ledger_records_each_run_once_despite_interruptions(
    spark, tmp_path, interrupter
):
    lakehouse = Lakehouse(
        spark, f"{tmp_path}/lakehouse", ["fact_rides"], change_feed=False
    )
    batches = [
        [make_ride("a"), make_ride(None)],
        [make_ride("a", 1), make_ride("b"), make_ride("c", total_fare=-1.0)],
        [],
    ]
    for batch_id, rides in enumerate(batches):
        messages = [
            make_message(10 * batch_id + i, ride) for i, ride in enumerate(rides)
        ]
        run_batch = partial(
            lakehouse.run, make_sources(InputTables(messages=messages), tmp_path)
        )
        for failure_dir in (
            ("silver/v1/_flows", "quality_ledger") if batch_id == 1 else ()
        ):
            assert interrupter.stops(
                run_batch,
                tmp_path / "lakehouse" / failure_dir,
                1 + ("_flows" in failure_dir),
            )
        run_batch()
    ledger = {
        (row["run_no"], row["rule_name"]): row
        for row in collect_records(lakehouse.ledger.read())
    }
    assert len(ledger) == 15

    def get_metric_per_run(rule_name: str, metric: str) -> list[int]:
        return [ledger[run_no, rule_name][metric] for run_no in (1, 2, 3)]

    assert get_metric_per_run("ride_id_not_null", "checked") == [2, 3, 0]
    assert get_metric_per_run("total_fare_not_negative", "failed") == [0, 1, 0]
    assert get_metric_per_run("one_row_per_ride", "passed") == [1, 2, 2]


def test_renamed_vehicle_type_creates_new_version_and_preserves_history(
    spark, tmp_path
):
    lakehouse = Lakehouse(spark, f"{tmp_path}/lakehouse", [VEHICLE.table])
    for minute, vehicle_type in enumerate(["Economy", "Basic"]):
        message = make_message(
            minute, make_ride("r", minute, vehicle_id="v", vehicle_type_id=1)
        )
        maps = map_files(MAPS | {"map_vehicle_types": [(1, "Zeta"), (1, vehicle_type)]})
        lakehouse.run(
            make_sources(InputTables(messages=[message], new_maps=maps), tmp_path)
        )
    versions = count_row_occurrences(
        lakehouse.gold.versions(VEHICLE), "vehicle_type", "__END_AT"
    )
    assert versions == Counter([("Economy", timestamp_at(1)), ("Basic", None)])
