import threading

import pytest

from farelake.session import run_concurrently, storage_defaults

TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"


def test_storage_defaults_apply_until_outermost_context_exits(spark):
    session = spark.newSession()
    with storage_defaults(session):
        with storage_defaults(session):
            assert session.conf.get(TIMESTAMP_TYPE_KEY) == "TIMESTAMP_MICROS"
        assert session.conf.get(TIMESTAMP_TYPE_KEY) == "TIMESTAMP_MICROS"
    assert session.conf.get(TIMESTAMP_TYPE_KEY, None) is None


def test_storage_defaults_do_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set(TIMESTAMP_TYPE_KEY, "INT96")
    with storage_defaults(session):
        assert session.conf.get(TIMESTAMP_TYPE_KEY) == "INT96"
    assert session.conf.get(TIMESTAMP_TYPE_KEY, None) == "INT96"


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    failure_event, results = threading.Event(), []

    def failing_job():
        failure_event.set()
        raise KeyError("first")

    with pytest.raises(KeyError):
        run_concurrently(
            spark, [failing_job, lambda: results.append(failure_event.wait(10))]
        )
    assert results == [True]
