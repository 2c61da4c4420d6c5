import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, lit

from farelake.operators.ordered import (
    Fold,
    Ordering,
    as_of_join,
    with_preceding_aggregate,
    with_lag,
)
from farelake.operators.percentiles import exact_percentiles
from farelake.operators.ranking import with_running_totals
from farelake.operators.sessions import with_session_start
from farelake.operators.skew import HotKeys
from tests.builders import timestamp_at, make_dataframe
from tests.comparison import count_row_occurrences, collect_records

READING_SCHEMA = "key string, at timestamp, id bigint, value int"


def generate_readings(count: int = 300) -> list[tuple]:
    rng = random.Random(count)
    keys = ["hot"] * 30 + [None] * 5 + [f"k{i}" for i in range(55)]
    values = [None, *range(20)]
    return [
        (
            rng.choice(keys),
            timestamp_at(5 * rng.randrange(-60, 60)),
            row_id,
            rng.choice(values),
        )
        for row_id in range(count)
    ]


def get_preceding_values(rows: list[tuple], current_row: tuple, sort_key) -> list:
    partition_rows = sorted(
        (row for row in rows if row[0] == current_row[0]), key=sort_key
    )
    return [row[3] for row in partition_rows[: partition_rows.index(current_row)]]


@pytest.fixture(params=["plain", "chunked by time", "chunked by number"])
def ordered(request, spark, nothing_is_small):
    df = make_dataframe(spark, READING_SCHEMA, generate_readings())
    if request.param == "chunked by number":
        return df, Ordering.of(df, HotKeys.of(df, ["key"]), "id"), lambda row: row[2]
    hot_keys = (
        HotKeys(["key"], {}) if request.param == "plain" else HotKeys.of(df, ["key"])
    )
    return df, Ordering.of(df, hot_keys, "at", "id"), lambda row: row[1:3]


def test_lag_crosses_chunk_boundaries(ordered):
    df, ordering, sort_key = ordered
    expected = [
        (row[2], [None, *get_preceding_values(generate_readings(), row, sort_key)][-1])
        for row in generate_readings()
    ]
    result_df = with_lag(df, ordering, {"previous": col("value")})
    assert count_row_occurrences(result_df, "id", "previous") == Counter(expected)


def test_running_maximum_crosses_chunk_boundaries(ordered):
    df, ordering, sort_key = ordered
    expected = [
        (
            row[2],
            max(
                set(get_preceding_values(generate_readings(), row, sort_key)) - {None},
                default=None,
            ),
        )
        for row in generate_readings()
    ]
    result_df = with_preceding_aggregate(
        df, ordering, "highest", Fold.maximum(col("value"))
    )
    assert count_row_occurrences(result_df, "id", "highest") == Counter(expected)


def test_hot_key_with_identical_timestamps_is_split_into_small_chunks(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 1000, 0, id) AS key", "id * id * id AS number"
    )
    df = df.withColumn("at", lit(timestamp_at()))
    ordering = Ordering.of(df, HotKeys.of(df, ["key"]), "at", "number")
    row_number = F.row_number().over(ordering.within_chunk()).alias("place")
    assert ordering.chunked(df).select(row_number).agg(F.max("place")).first()[0] < 50


@pytest.mark.parametrize("chunked", [False, True])
def test_as_of_join_matches_latest_entry_at_or_before_each_row(spark, chunked):
    probes = [*generate_readings(200), ("hot", None, 200, 0)]
    history = {
        (key, valid_from): entry_id
        for key, valid_from, entry_id, _ in generate_readings(80)
    }

    def lookup_as_of(key, ts):
        start_times = [
            valid_from
            for k, valid_from in history
            if key and ts and k == key and valid_from <= ts
        ]
        return history[key, max(start_times)] if start_times else None

    probes_df = make_dataframe(spark, READING_SCHEMA, probes)
    history_df = make_dataframe(
        spark,
        "key string, since timestamp, entry int",
        [(*k, entry_id) for k, entry_id in history.items()],
    )
    hot_keys = HotKeys.of(probes_df, ["key"]) if chunked else HotKeys(["key"], {})
    result_df = as_of_join(
        probes_df, history_df, hot_keys, "at", "since", "found"
    ).select("id", "found.entry")
    assert count_row_occurrences(result_df) == Counter(
        (row_id, lookup_as_of(key, ts)) for key, ts, row_id, _ in probes
    )


def test_running_totals_follow_global_order_across_range_partitions(spark):
    rows = generate_readings()
    sorted_rows = sorted(rows, key=lambda row: (row[3] is None, -(row[3] or 0), row[2]))
    running_sums = list(accumulate(row[2] for row in sorted_rows))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df = with_running_totals(
            make_dataframe(spark, READING_SCHEMA, rows),
            [desc_nulls_last("value"), asc("id")],
            {"place": lit(1), "sum": col("id")},
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [
        (row[2], i + 1, running_sums[i], running_sums[-1])
        for i, row in enumerate(sorted_rows)
    ]
    assert count_row_occurrences(
        result_df, "id", "place", "sum", "sum_total"
    ) == Counter(expected)


def test_gap_equal_to_threshold_continues_session(spark):
    session_starts = {-1: -1, 29: -1, 59: -1, 89.001: 89.001, 90: 89.001, 500: 500}
    df = make_dataframe(
        spark,
        "key string, at timestamp",
        [("a", timestamp_at(minute)) for minute in session_starts],
    )
    result_df = with_session_start(df, "key", "at", gap_seconds=1800)
    assert count_row_occurrences(result_df, "at", "session_start") == Counter(
        (timestamp_at(minute), timestamp_at(start))
        for minute, start in session_starts.items()
    )


def test_exact_percentiles_match_numpy_interpolation(spark):
    rows = [row for row in generate_readings() if row[3] is not None]
    quantiles = {"least": 0.0, "median": 0.5, "tail": 0.99}
    for actual in collect_records(
        exact_percentiles(
            make_dataframe(spark, READING_SCHEMA, rows), ["key"], "value", quantiles
        )
    ):
        values = [row[3] for row in rows if row[0] == actual["key"]]
        expected = np.quantile(values, list(quantiles.values()))
        assert [actual[name] for name in quantiles] == pytest.approx(expected)
