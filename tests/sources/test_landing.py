from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from farelake.sources.landing import read_landing, unpack_archive
from tests.builders import make_dataframe, write_landing_files
from tests.comparison import count_row_occurrences, collect_records

PLAIN_NAME_FILES = {"a.json": '[\r\n{"name": "Ærø 🚕"}]', "b-2.json": ""}
EDGE_CASE_NAME_FILES = {
    "../up.json": "1",
    "_hidden.json": "2",
    "a b+%20:c.json": "3",
    "x.gz": "4",
    "007": "5",
}


def unpack_and_read_files(spark, files: dict[str, str], folder) -> dict[str, str]:
    archive_df = make_dataframe(
        spark, "file_name string, content string", files.items()
    )
    rows = collect_records(read_landing(spark, unpack_archive(archive_df, str(folder))))
    return {row["file_name"]: row["content"].removesuffix("\n") for row in rows}


def test_unpack_writes_one_file_per_row_without_subdirectories(spark, tmp_path):
    assert (
        unpack_and_read_files(spark, PLAIN_NAME_FILES, tmp_path / "landing")
        == PLAIN_NAME_FILES
    )
    entries = list((tmp_path / "landing").iterdir())
    assert all(path.is_file() for path in entries)
    assert (
        sum(path.name[0] not in "._" and path.stat().st_size > 0 for path in entries)
        == 2
    )


def test_unpack_preserves_edge_case_names_and_prevents_path_traversal(spark, tmp_path):
    assert (
        unpack_and_read_files(
            spark, PLAIN_NAME_FILES | EDGE_CASE_NAME_FILES, tmp_path / "landing"
        )
        == PLAIN_NAME_FILES | EDGE_CASE_NAME_FILES
    )
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_large_files_are_balanced_across_partitions(spark, tmp_path):
    large_files = {f"large-{n}.json": "1" * (40_000 + n) for n in range(96)}
    small_files = {f"small-{n}.json": "2" * (1 + n) for n in range(900)}
    landing_df = read_landing(
        spark, write_landing_files(tmp_path, large_files | small_files)
    )
    rows = collect_records(landing_df.withColumn("task", spark_partition_id()))
    assert sorted((x["file_name"], x["content"]) for x in rows) == sorted(
        (large_files | small_files).items()
    )
    bytes_by_partition = Counter()
    for row in rows:
        bytes_by_partition[row["task"]] += len(row["content"])
    assert max(bytes_by_partition.values()) < bytes_by_partition.total() / 3
    assert len(bytes_by_partition) <= 2 * spark.sparkContext.defaultParallelism


def test_file_size_buckets_with_similar_totals_are_balanced_across_partitions(
    spark, tmp_path
):
    # The file count halves as the size doubles, so no size bucket fills one core's share of the data.
    sizes = [(6144 << step) - 4096 for step in range(10) for _ in range(512 >> step)]
    files = {f"{n}.json": "1" * size for n, size in enumerate(sizes)}
    landing_df = read_landing(spark, write_landing_files(tmp_path, files))
    rows = collect_records(landing_df.withColumn("task", spark_partition_id()))
    assert sorted((x["file_name"], x["content"]) for x in rows) == sorted(files.items())
    bytes_by_partition = Counter()
    for row in rows:
        bytes_by_partition[row["task"]] += len(row["content"])
    assert max(bytes_by_partition.values()) < bytes_by_partition.total() / 6


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert collect_records(read_landing(spark, str(tmp_path))) == []


def test_unpack_to_mounted_directory_writes_no_extra_files_per_row(spark, tmp_path):
    files = {f"{n}.json": "[]" for n in range(40)}
    assert unpack_and_read_files(spark, files, tmp_path / "a b%20c") == files
    assert (
        sum("_named" not in path.name for path in (tmp_path / "a b%20c").iterdir())
        == 40
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_unpack_preserves_duplicate_rows_on_any_file_system(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        monkeypatch.setattr(
            "farelake.storage.files.mounted_path", lambda spark, path: None
        )
    rows = [("a", "Ærø"), ("a", "Ærø"), ("a", "2"), ("b", "2"), ("c", None)]
    archive_df = make_dataframe(spark, "file_name string, content string", rows)
    landing_dir = unpack_archive(archive_df, f"{tmp_path}/landing")
    expected = {("a", "Ærø\n"): 2, ("a", "2\n"): 1, ("b", "2\n"): 1, ("c", ""): 1}
    assert count_row_occurrences(read_landing(spark, landing_dir)) == expected
    with pytest.raises(FileExistsError):
        unpack_archive(archive_df, landing_dir)
