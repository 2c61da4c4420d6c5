from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from farelake.operators.frequent import find_frequent_items
from farelake.operators.joins import lookup_join, semi_join, anti_join
from farelake.operators.sizes import is_small
from farelake.operators.skew import SHARD, HotKeys
from farelake.storage.scratch import materialize
from tests.builders import make_dataframe
from tests.comparison import count_row_occurrences, get_executed_plan

SKEWED_ROWS = [(["hot", None, f"k{i}"][i % 3], i) for i in range(900)]


@pytest.fixture
def skewed(spark):
    return make_dataframe(spark, "key string, id int", SKEWED_ROWS)


def test_detects_and_salts_hot_keys_including_null(skewed, nothing_is_small):
    hot_keys = HotKeys.of(skewed, ["key"])
    assert set(count_row_occurrences(skewed.filter(hot_keys.is_hot()), "key")) == {
        ("hot",),
        (None,),
    }
    assert set(
        count_row_occurrences(skewed.filter(hot_keys.without_null().is_hot()), "key")
    ) == {("hot",)}
    assert (
        max(count_row_occurrences(hot_keys.deal(skewed, "id"), "key", SHARD).values())
        < len(SKEWED_ROWS) / 16
    )


def test_finds_no_hot_keys_in_uniform_or_empty_input(skewed, nothing_is_small):
    assert not HotKeys.of(skewed, ["id"])
    assert not HotKeys.of(skewed.filter("id < 0"), ["key"])


def test_detects_hot_keys_in_small_input(skewed):
    assert len(HotKeys.of(materialize(skewed), ["key"]).shards) == 2


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000, numPartitions=7)
    item_col = (
        when(col("id") % 50 == 0, -1)
        .when(col("id") % 250 == 1, -2)
        .otherwise(col("id"))
    )
    [row] = find_frequent_items(df, item_col, one_in=50).collect()
    assert (row.item, row.total) == (-1, 200_000)
    assert 4000 <= row.estimate < 6000


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_above_broadcast_threshold_does_not_drop_or_duplicate_rows(
    spark, skewed, nothing_is_small, how
):
    names = {"hot": "guest", "k2": "two", "unused": "none"}
    lookup_df = make_dataframe(
        spark, "key string, name string", [*names.items(), (None, "matches nothing")]
    )
    joined_df = lookup_join(skewed, lookup_df, ["key"], "id", how)
    expected = [
        (key, row_id, names.get(key))
        for key, row_id in SKEWED_ROWS
        if how == "left" or key in names
    ]
    assert count_row_occurrences(joined_df) == Counter(expected)
    assert "Broadcast" not in get_executed_plan(joined_df)


def test_filtered_large_table_is_not_considered_small(spark):
    assert is_small(materialize(spark.range(100)))
    assert not is_small(spark.range(10**9).filter("id % 1000000 = 0"))


def test_semi_and_anti_joins_are_null_safe(spark):
    left_df = make_dataframe(spark, "key string", [("a",), ("b",), (None,)])
    right_df = make_dataframe(spark, "key string", [("a",), ("a",), (None,)])
    assert count_row_occurrences(semi_join(left_df, right_df, ["key"])) == Counter(
        [("a",), (None,)]
    )
    assert count_row_occurrences(anti_join(left_df, right_df, ["key"])) == Counter(
        [("b",)]
    )
