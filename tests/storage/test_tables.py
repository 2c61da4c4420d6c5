from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from farelake.storage.loads import LoadLog
from farelake.storage.scratch import materialize, passing_results, get_scratch_root
from farelake.storage.tables import Table
from tests.builders import make_dataframe, write_landing_files
from tests.comparison import count_row_occurrences

TABLE_SCHEMA = "day int, value string"

pytestmark = pytest.mark.concurrent


def test_replace_removes_stale_partitions_and_columns(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", "day")
    table.replace(make_dataframe(spark, TABLE_SCHEMA, [(1, "a"), (None, "b")]))
    table.replace(make_dataframe(spark, "day int, amount int", [(2, 7)]))
    assert count_row_occurrences(table.read()) == Counter([(2, 7)])


def test_empty_table_preserves_schema(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", "day")
    table.replace(make_dataframe(spark, TABLE_SCHEMA, []))
    assert table.read().dtypes == [("day", "int"), ("value", "string")]


def test_replace_does_not_overwrite_non_table_directory(spark, tmp_path):
    table = Table(
        spark, write_landing_files(tmp_path / "reports", {"notes.txt": "keep"})
    )
    with pytest.raises(FileExistsError):
        table.replace(make_dataframe(spark, TABLE_SCHEMA, [(1, "a")]))
    assert (tmp_path / "reports/notes.txt").read_text() == "keep"


def test_rewrite_can_empty_target_partitions_and_preserves_others(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", "day")
    table.replace(
        make_dataframe(spark, TABLE_SCHEMA, [(None, "a"), (1, "b"), (2, "c"), (3, "d")])
    )
    table.rewrite(
        "load", [None, "1", "2"], make_dataframe(spark, TABLE_SCHEMA, [(2, "e")])
    )
    assert count_row_occurrences(table.read()) == Counter([(2, "e"), (3, "d")])
    assert not table.needs("load")


@pytest.mark.parametrize("write", [1, 2, 3, 4, 5])
def test_interrupted_rewrite_is_atomic_for_readers(spark, tmp_path, interrupter, write):
    table = Table(spark, f"{tmp_path}/table", "day")
    table.replace(make_dataframe(spark, TABLE_SCHEMA, [(1, "moves"), (None, "stays")]))
    rewrite = partial(
        table.rewrite,
        "load",
        ["1", "2"],
        make_dataframe(spark, TABLE_SCHEMA, [(2, "moves")]),
    )
    assert interrupter.stops(rewrite, tmp_path, write)
    assert count_row_occurrences(table.read()) == Counter(
        [(1 if write <= 2 else 2, "moves"), (None, "stays")]
    )


@pytest.mark.parametrize("write", [1, 2, 3])
def test_load_log_append_is_idempotent_after_interruption(
    spark, tmp_path, interrupter, write
):
    log = LoadLog(spark, f"{tmp_path}/log", "day")
    rows = [(1, "a"), (1, "a"), (None, "b")]
    append = partial(log.append, "007", make_dataframe(spark, TABLE_SCHEMA, rows))
    assert interrupter.stops(append, tmp_path, write)
    assert not log.exists() or log.read().isEmpty()
    for load_id in ("007", "007", "other"):
        log.append(load_id, make_dataframe(spark, TABLE_SCHEMA, rows))
    assert count_row_occurrences(log.read()) == Counter(rows * 2)
    assert count_row_occurrences(log.read_load("007")) == Counter(rows)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    written_files = materialize(spark.range(3)).inputFiles()
    assert written_files and all(
        spark.conf.get("spark.checkpoint.dir") in uri for uri in written_files
    )


def test_intermediate_results_are_deleted_on_context_exit(spark):
    with passing_results(spark) as materialize_temp:
        written_files = [
            Path(uri.removeprefix("file://"))
            for uri in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert written_files and all(path.exists() for path in written_files)
    assert not any(path.exists() for path in written_files)


def test_rejects_path_like_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name a load"):
        LoadLog(spark, f"{tmp_path}/log").append("a/../../b", spark.range(1))


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
