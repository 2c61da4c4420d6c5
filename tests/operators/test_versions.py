import itertools
import random
from collections import Counter
from functools import partial

import pytest

from farelake.operators.skew import HotKeys
from farelake.operators.versions import (
    EFFECTIVE_TS,
    END_AT,
    START_AT,
    VersionedTable,
    VersioningSpec,
    build_versions,
    get_current_state,
    require_valid_history,
)
from farelake.quality.validation import ValidationError
from tests.builders import timestamp_at, make_dataframe
from tests.comparison import count_row_occurrences

SPEC = VersioningSpec("key", tracked=("name", "phone"), untracked=("rating",))
OBSERVATION_SCHEMA = "key string, name string, phone string, rating int, effective_ts timestamp, ingest_order int"
OUTPUT_COLUMNS = ("key", "name", "phone", "rating", EFFECTIVE_TS, START_AT, END_AT)
WRITES_PER_MERGE = 7

pytestmark = pytest.mark.concurrent


def observations(seed: int, count: int = 240) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 20 + [f"k{i}" for i in range(30)]
    tracked_values = [("a", None)] * 6 + [(None, "a"), (None, None), ("A", None)]
    return [
        (
            rng.choice(keys),
            *rng.choice(tracked_values),
            rng.choice([None, 4, 5]),
            timestamp_at(10 * rng.randrange(25), days=rng.choice([0, 40])),
            ingest_order,
        )
        for ingest_order in range(count)
    ]


def compute_expected_versions(rows: list[tuple]) -> Counter:
    """Build the expected SCD Type 2 history by processing each key's rows in timestamp order."""
    deduplicated = {
        (row[0], row[4]): row for row in sorted(rows, key=lambda row: row[5])
    }
    versions = []
    for (key, effective_ts), (_, name, phone, rating, *_) in sorted(
        deduplicated.items()
    ):
        open_version = versions[-1] if versions and versions[-1][0] == key else None
        if open_version and open_version[1:3] == [name, phone]:
            open_version[3:5] = rating, effective_ts
            continue
        if open_version:
            open_version[6] = effective_ts
        versions.append([key, name, phone, rating, effective_ts, effective_ts, None])
    return Counter(map(tuple, versions))


def make_versioned_table(spark, folder) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/versions", SPEC)


@pytest.mark.parametrize("chunked", [False, True])
def test_build_versions_matches_reference_implementation(spark, chunked):
    df = make_dataframe(spark, OBSERVATION_SCHEMA, observations(0))
    hot_keys = HotKeys.of(df, ["key"]) if chunked else HotKeys(["key"], {})
    assert count_row_occurrences(
        build_versions(df, SPEC, hot_keys), *OUTPUT_COLUMNS
    ) == compute_expected_versions(observations(0))


def test_current_state_matches_open_version(spark):
    result_df = get_current_state(
        make_dataframe(spark, OBSERVATION_SCHEMA, observations(1)), SPEC
    )
    expected = [
        version[:5]
        for version in compute_expected_versions(observations(1))
        if version[6] is None
    ]
    assert count_row_occurrences(result_df, *OUTPUT_COLUMNS[:5]) == Counter(expected)


@pytest.mark.parametrize("arrival", ["in order", "backwards", "shuffled"])
def test_history_is_independent_of_batching_and_arrival_order(
    spark, tmp_path, nothing_is_small, arrival
):
    rows = sorted(
        observations(2), key=lambda row: row[4], reverse=arrival == "backwards"
    )
    if arrival == "shuffled":
        random.Random(2).shuffle(rows)
    table = make_versioned_table(spark, tmp_path)
    for start, end in itertools.pairwise([0, 120, 200, 200, 232, 240]):
        table.merge(
            f"rows-{start}-{end}",
            make_dataframe(spark, OBSERVATION_SCHEMA, rows[start:end]),
        )
        assert count_row_occurrences(
            table.read(), *OUTPUT_COLUMNS
        ) == compute_expected_versions(rows[:end])
        if start == 120:
            table.compact()


def test_single_key_merge_writes_only_changed_versions(spark, tmp_path):
    table = make_versioned_table(spark, tmp_path)
    rows = [
        (f"k{i}", name, None, 4, timestamp_at(minute), i)
        for i in range(500)
        for minute, name in enumerate("ab")
    ]
    table.merge("all", make_dataframe(spark, OBSERVATION_SCHEMA, rows))
    files_before = set(table.read().inputFiles())
    table.merge(
        "one",
        make_dataframe(
            spark, OBSERVATION_SCHEMA, [("k7", "c", None, 4, timestamp_at(5), 999)]
        ),
    )
    assert files_before < set(table.read().inputFiles())
    assert count_row_occurrences(table.read_load("one"), "name", END_AT) == Counter(
        [("b", timestamp_at(5)), ("c", None)]
    )
    assert table.current().count() == 500


@pytest.mark.parametrize("write", range(1, WRITES_PER_MERGE + 2))
def test_late_arriving_row_splits_version_despite_failure_at_any_write(
    spark, tmp_path, interrupter, write
):
    initial_rows = [
        ("k", "a", None, 4, timestamp_at(minute), minute) for minute in (0, 20, 30)
    ]
    late_rows = [("k", "b", None, 5, timestamp_at(10), 99)]
    table = make_versioned_table(spark, tmp_path)
    table.merge("early", make_dataframe(spark, OBSERVATION_SCHEMA, initial_rows))
    merge_late_rows = partial(
        table.merge, "late", make_dataframe(spark, OBSERVATION_SCHEMA, late_rows)
    )
    assert interrupter.stops(merge_late_rows, tmp_path, write) == (
        write <= WRITES_PER_MERGE
    )
    merge_late_rows()
    expected = [
        ("a", timestamp_at(0), timestamp_at(10)),
        ("b", timestamp_at(10), timestamp_at(20)),
        ("a", timestamp_at(20), None),
    ]
    assert count_row_occurrences(table.read(), "name", START_AT, END_AT) == Counter(
        expected
    )


def test_single_correction_collapses_three_versions_into_one(spark, tmp_path):
    initial_rows = [
        ("k", name, None, 4, timestamp_at(days=40 * i), i)
        for i, name in enumerate("aba")
    ]
    correction = [("k", "a", None, 4, timestamp_at(days=40), 9)]
    table = make_versioned_table(spark, tmp_path)
    for load_id, rows in {
        "first": initial_rows,
        "correction": correction,
        "first-again": initial_rows,
    }.items():
        table.merge(load_id, make_dataframe(spark, OBSERVATION_SCHEMA, rows))
    assert count_row_occurrences(table.read(), "name", START_AT, END_AT) == Counter(
        [("a", timestamp_at(), None)]
    )


@pytest.mark.parametrize(
    "versions",
    [
        pytest.param([("a", 0, 1), ("b", 2, None)], id="gap"),
        pytest.param([("a", 0, 2), ("b", 1, 2), ("c", 2, None)], id="overlap"),
        pytest.param([("a", 0, None), ("b", 1, None)], id="two current"),
        pytest.param([("a", 0, 1)], id="none current"),
        pytest.param([(None, 0, 1), (None, 1, None)], id="no change"),
        pytest.param([("a", 0, 1), ("b", 1, 0), ("c", 5, None)], id="backwards"),
    ],
)
def test_validation_rejects_invalid_history(spark, versions):
    rows = [
        (
            "k",
            name,
            None,
            timestamp_at(start),
            None if end is None else timestamp_at(end),
        )
        for name, start, end in versions
    ]
    schema = f"key string, name string, phone string, {START_AT} timestamp, {END_AT} timestamp"
    with pytest.raises(ValidationError):
        require_valid_history(make_dataframe(spark, schema, rows), SPEC)
