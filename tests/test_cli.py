import os

import pytest

from farelake import cli
from farelake.queries.listing import get_all_queries
from farelake.schema import MESSAGE_TYPES
from tests.builders import (
    MAPS,
    as_json,
    append_parquet_file,
    write_landing_files,
    map_files,
    make_message,
    make_ride,
)
from tests.comparison import count_row_occurrences

DATE_ARGS = "--start-date 2025-03-08 --end-date 2025-03-09"


@pytest.fixture
def farelake(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test SparkSession and returns stdout without spaces."""
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)

    def run(command: str) -> str:
        cli.main(command.split())
        return capsys.readouterr().out.replace(" ", "")

    return run


def test_run_then_status_publish_and_sql(spark, farelake, tmp_path):
    maps_path = write_landing_files(tmp_path / "maps", map_files(MAPS))
    history_path = write_landing_files(
        tmp_path / "history",
        {"rides.json": as_json([make_ride("a"), make_ride("old", -9000)])},
    )
    feed_path = append_parquet_file(
        tmp_path / "feed",
        MESSAGE_TYPES,
        [make_message(0, make_ride("b")), make_message(1, None)],
    )
    root_arg = f"--root {os.path.relpath(tmp_path)}/lakehouse"

    source_args = f"--maps {maps_path} --history {history_path} --messages {feed_path}"
    inventory = farelake(f"run {root_arg} {source_args} --register")
    assert (
        "|rides_staging|bronze|4|" in inventory and "|fact_rides|gold|3|" in inventory
    )
    assert spark.table("gold.fact_rides").count() == 3
    assert "|ride_id_not_null|bronze|drop|4|3|1|0|25.0|" in farelake(
        f"status {root_arg}"
    )
    assert "|daily_trend|2|2|" in farelake(f"publish {root_arg} {DATE_ARGS}")

    date_filter = "booking_date BETWEEN :start_date AND :end_date"
    write_landing_files(
        tmp_path, {"rides.sql": f"SELECT ride_id FROM fact_rides WHERE {date_filter};"}
    )
    farelake(
        f"sql {root_arg} {DATE_ARGS} --output {tmp_path}/rides {tmp_path}/rides.sql"
    )
    assert set(count_row_occurrences(spark.read.parquet(f"{tmp_path}/rides"))) == {
        ("a",),
        ("b",),
    }


def test_query_uses_date_range_from_command_line(spark, farelake, tmp_path, odd_dir):
    farelake(
        f"query daily_trend --data {odd_dir} {DATE_ARGS} --output {tmp_path}/trend"
    )
    assert spark.read.parquet(f"{tmp_path}/trend").count() == 2


def test_list_describes_every_query(farelake):
    assert len(farelake("list").splitlines()) == len(get_all_queries())


@pytest.mark.parametrize(
    "line",
    ["run --root r --maps m --history h", f"query dim_city --data d {DATE_ARGS}"],
)
def test_missing_feed_or_unsupported_option_exits_with_error_message(farelake, line):
    with pytest.raises(SystemExit, match="--messages|takes no"):
        farelake(line)
