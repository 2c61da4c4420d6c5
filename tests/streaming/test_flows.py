from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from farelake.queries.live import flow_progress_log
from farelake.storage.parquet import MAX_FILES_SETTING, stream_parquet
from farelake.streaming.flows import FlowRunner
from tests.builders import InputTables, append_parquet_file, make_message, make_ride
from tests.comparison import count_row_occurrences

pytestmark = pytest.mark.concurrent


def test_progress_log_records_row_counts_and_backlog_per_batch(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_FILES_SETTING, "1")
    for start_offset in (0, 2, 4):
        messages = [
            make_message(start_offset, make_ride("kept")),
            make_message(start_offset + 1, make_ride(None)),
        ]
        data_dir = InputTables(messages=messages).write(tmp_path / "input")
    flow_progress_log(session, data_dir, f"{tmp_path}/tables")
    progress_df = flow_progress_log(session, data_dir, f"{tmp_path}/tables").filter(
        "flow = 'valid_rides'"
    )
    columns = ("batch_id", "rows_read", "rows_written", "rows_dropped", "backlog_rows")
    expected_batches = [(0, 2, 1, 1, 4), (1, 2, 1, 1, 2), (2, 2, 1, 1, 0)]
    assert count_row_occurrences(progress_df, *columns) == Counter(
        [*expected_batches, (None, 6, 3, 3, 0), (None, 0, 0, 0, 0)]
    )


def test_failed_batch_is_logged_and_retried_with_same_load_id(spark, tmp_path):
    source = append_parquet_file(tmp_path / "source", {"id": "int"}, [{"id": 1}])
    runner = FlowRunner(spark, f"{tmp_path}/flows")
    attempts = []

    def fail_on_first_attempt(load_id, batch_df):
        attempts.append((load_id, batch_df.count()))
        if len(attempts) == 1:
            raise OSError("disk full")

    with pytest.raises(StreamingQueryException, match="disk full"):
        runner.apply(
            "copy", stream_parquet(spark, source, "id int"), fail_on_first_attempt
        )
    runner.apply("copy", stream_parquet(spark, source, "id int"), fail_on_first_attempt)
    assert attempts == [("copy-00000000", 1)] * 2
    runs_df = runner.progress.read().filter("entry = 'run'")
    assert count_row_occurrences(runs_df, "outcome") == Counter(
        [("failed",), ("succeeded",)]
    )


def test_progress_log_is_empty_before_first_run(spark, tmp_path):
    assert FlowRunner(spark, f"{tmp_path}/flows").progress.read().isEmpty()
