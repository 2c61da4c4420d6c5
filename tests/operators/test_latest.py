import random
from collections import Counter

import pytest

from farelake.operators import sizes
from farelake.operators.latest import LatestTable
from farelake.operators.revisions import diff_snapshots
from farelake.quality.validation import ValidationError, require_one_row_per_key
from farelake.session import storage_defaults
from tests.builders import make_dataframe
from tests.comparison import count_row_occurrences, count_scanned_rows

CANDIDATE_SCHEMA = "key string, day int, value string, sequence int, ingest_order int"
WRITES_PER_TWO_LOADS = 16


class UpsertHarness:
    def __init__(self, spark, folder):
        self.table = LatestTable(spark, f"{folder}/table", "key", "sequence", "day")
        self.feed = self.table.feed

    def merge(self, load_id: str, rows: list[tuple]) -> None:
        updates_df = make_dataframe(self.table.spark, CANDIDATE_SCHEMA, rows)
        self.table.merge(load_id, updates_df, change_feed=True)


def test_upsert_keeps_latest_row_and_change_feed_reproduces_table(spark, tmp_path):
    rng = random.Random(3)
    target = UpsertHarness(spark, tmp_path)
    ingest_orders = iter(rng.sample(range(1000), 1000))
    all_rows, replica = [], Counter()
    for load_id in ("first", "second", "third", "fourth"):
        choices = ([None, 1, 2, 3], [None, "x"], [None, 1, 2])
        rows = [
            (f"k{key}", *map(rng.choice, choices), next(ingest_orders))
            for key in rng.sample(range(40), 25)
        ]
        target.merge(load_id, rows)
        all_rows = sorted(all_rows + rows, key=lambda row: (row[3] or 0, row[4]))
        latest_rows = {row[0]: row for row in all_rows}.values()
        assert count_row_occurrences(target.table.read()) == Counter(latest_rows)

        for change_type, *image, _, _ in count_row_occurrences(
            target.feed.read_load(load_id)
        ).elements():
            replica[tuple(image)] += -1 if change_type == "update_preimage" else 1
        assert replica == Counter(row[:4] for row in latest_rows)
        if load_id == "second":
            target.table.compact()


@pytest.mark.concurrent
@pytest.mark.parametrize("write", range(1, WRITES_PER_TWO_LOADS + 2))
def test_partition_change_recovers_from_failure_at_any_write(
    spark, tmp_path, interrupter, write
):
    first_batch = [("moves", None, "old", 1, 1), ("stays", 2, "kept", 5, 2)]
    second_batch = [("moves", 2, None, 2, 3), ("stays", 3, "stale", 4, 4)]
    target = UpsertHarness(spark, tmp_path)

    def merge_batches() -> None:
        target.merge("first", first_batch)
        target.merge("second", second_batch)

    assert interrupter.stops(merge_batches, tmp_path, write) == (
        write <= WRITES_PER_TWO_LOADS
    )
    merge_batches()
    assert count_row_occurrences(target.table.read()) == Counter(
        [second_batch[0], first_batch[1]]
    )
    assert count_row_occurrences(target.feed.read(), "change_type") == {
        ("insert",): 2,
        ("update_preimage",): 1,
        ("update_postimage",): 1,
    }


def test_small_upsert_avoids_full_table_scan_and_rewrite(spark, tmp_path):
    target = UpsertHarness(spark, tmp_path)
    row_count = 200_000
    initial_df = spark.range(row_count).selectExpr(
        "concat('k', id) key",
        "int(id % 4) day",
        "'x' value",
        "1 sequence",
        "0 ingest_order",
    )
    target.table.merge("large", initial_df)
    files_before = set(target.table.read().inputFiles())
    updates = [
        ("k7", 1, "moved", 2, 1),
        ("k8", 0, "stale", 0, 2),
        ("new", 2, "x", 1, 3),
    ]
    updates_df = make_dataframe(spark, CANDIDATE_SCHEMA, updates)
    with storage_defaults(spark):
        for table in (target.table, target.table.index):
            assert (
                0
                < count_scanned_rows(table.rows(table.near(updates_df)))
                < row_count / 6
            )

    target.merge("small", updates)
    assert files_before < set(target.table.read().inputFiles())
    assert count_row_occurrences(target.table.read_load("small"), "key") == {
        ("k7",): 1,
        ("new",): 1,
    }
    assert target.table.counts("small") == {
        "rows_written": 2,
        "rows_added": 1,
        "keys_added": 1,
    }
    assert target.table.read().count() == row_count + 1


def test_small_key_lookup_avoids_shuffle_with_large_index(
    spark, tmp_path, nothing_is_small, monkeypatch, capsys
):
    table = UpsertHarness(spark, tmp_path).table
    initial_df = spark.range(50_000).selectExpr(
        "concat('k', id) key",
        "int(id % 4) day",
        "'x' value",
        "1 sequence",
        "0 ingest_order",
    )
    updated_row = ("k7", None, "moved", 2, 1)
    unchanged_row = ("k8", 0, "x", 1, 0)
    table.merge("large", initial_df)
    table.merge("small", make_dataframe(spark, CANDIDATE_SCHEMA, [updated_row]))
    monkeypatch.setattr(
        sizes, "SMALL_BYTES", sizes.estimate_size_bytes(table.index.read()) // 10
    )

    matched_df = table.rows_of(
        make_dataframe(spark, "key string", zip(["k7", "k8", "k8", "unknown", None]))
    )
    assert count_row_occurrences(matched_df) == {updated_row: 1, unchanged_row: 1}
    matched_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert table.rows_of(make_dataframe(spark, "key string", [("unknown",)])).isEmpty()


def test_empty_load_reads_no_data_files(spark, tmp_path):
    target = UpsertHarness(spark, tmp_path)
    target.merge("first", [("a", 1, "x", 1, 1)])
    for path in tmp_path.rglob("*.parquet"):
        # Corrupted on purpose: the load below fails if it opens this file.
        path.write_bytes(b"unreadable")
    target.merge("empty", [])
    assert target.table.counts("empty")["rows_written"] == 0


def test_invalid_load_is_not_committed(spark, tmp_path):
    target = UpsertHarness(spark, tmp_path)
    valid_row = ("a", 1, "x", 1, 1)
    target.merge("first", [valid_row])
    with pytest.raises(ValidationError):
        target.merge("twice", [("a", 1, "y", 2, 2), ("a", 2, "z", 3, 3)])
    assert count_row_occurrences(target.table.read()) == {valid_row: 1}
    assert count_row_occurrences(target.feed.read(), "change_type") == {("insert",): 1}


def test_diff_snapshots_classifies_inserts_updates_and_deletes(spark):
    before_df = make_dataframe(
        spark, "key int, value string", [(1, None), (2, None), (3, "gone")]
    )
    after_df = make_dataframe(
        spark, "key int, value string", [(1, None), (2, "set"), (4, None)]
    )
    assert set(count_row_occurrences(diff_snapshots(before_df, after_df, ["key"]))) == {
        ("update_preimage", 2, None),
        ("update_postimage", 2, "set"),
        ("delete", 3, "gone"),
        ("insert", 4, None),
    }


@pytest.mark.parametrize("keys", [["a", "a"], ["a", None]])
def test_validation_rejects_duplicate_or_null_keys(spark, keys):
    with pytest.raises(ValidationError):
        require_one_row_per_key(make_dataframe(spark, "key string", zip(keys)), "key")
