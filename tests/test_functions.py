import random
from collections import Counter
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import left, lit

from farelake.functions import bands
from farelake.functions.numbers import exact_sum, rounded_mean, rounded_ratio
from farelake.functions.rides import fingerprint, is_cancelled, is_completed
from farelake.functions.time import Period, clock_minutes_between, utc_date, utc_hour
from farelake.schema import RIDE_TYPES
from tests.builders import make_arrow_table, timestamp_at, make_dataframe
from tests.comparison import count_row_occurrences


def evaluate_expressions(spark, column_ddl: str, values, *expressions) -> dict:
    """Map each input value to its expression result, or to a tuple for multiple expressions."""
    rows = count_row_occurrences(
        make_dataframe(spark, column_ddl, zip(values)).select("*", *expressions)
    )
    return {
        value: results[0] if len(results) == 1 else tuple(results)
        for value, *results in rows
    }


@pytest.mark.parametrize(
    "column, band, numbers",
    [
        (
            "booking_hour int",
            bands.time_of_day,
            {4: 5, 5: 1, 9: 1, 10: 2, 19: 3, 23: 4, None: 5},
        ),
        (
            "distance_miles double",
            bands.distance_band,
            {-1: 1, 2: 2, 19.99: 4, 20: 5, None: 5},
        ),
        (
            "surge_multiplier double",
            bands.surge_band,
            {1: 1, 1.5: 2, 2: 3, 2.01: 4, None: 4},
        ),
    ],
)
def test_band_boundaries(spark, column, band, numbers):
    assert (
        evaluate_expressions(spark, column, numbers, left(band(), lit(1)).cast("int"))
        == numbers
    )


def test_statuses_are_trimmed_of_spaces_only(spark):
    expected_flags = {
        " Finished ": (True, False),
        "CANCELED": (False, True),
        "\tcompleted": (False, False),
        None: (None, None),
    }
    assert (
        evaluate_expressions(
            spark,
            "name string",
            expected_flags,
            is_completed("name"),
            is_cancelled("name"),
        )
        == expected_flags
    )


def test_ratios_match_decimal_half_up_rounding(spark):
    rng = random.Random(9)
    pairs = [
        (rng.randint(-999, 999), rng.choice([3, 8, 40, 200, 400])) for _ in range(300)
    ]
    expected = [
        (
            numerator,
            denominator,
            float(
                (Decimal(numerator) / denominator).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            ),
        )
        for numerator, denominator in pairs
    ]
    input_df = make_dataframe(spark, "part bigint, whole bigint", [*pairs, (1, 0)])
    actual_df = input_df.withColumn("ratio", rounded_ratio("part", "whole", 2))
    assert count_row_occurrences(actual_df) == Counter([*expected, (1, 0, None)])


def test_money_is_summed_and_averaged_without_floating_point_error(spark):
    fares_df = make_dataframe(spark, "fare double", [(0.1,), (0.2,), (0.14,), (0.14,)])
    actual = fares_df.select(exact_sum("fare"), rounded_mean("fare", 2)).first()
    assert tuple(actual) == (0.58, 0.15)


@pytest.mark.parametrize(
    "values, total, mean",
    [([1e30, 10], 1e30, 5e29), ([1e17], 1e17, 1e17), ([1e300, -1e300, 0.3], 0.3, 0.1)],
)
def test_sum_and_mean_handle_large_amounts_without_overflow(spark, values, total, mean):
    amounts_df = make_dataframe(spark, "x double", zip([*values, None]))
    assert tuple(amounts_df.select(exact_sum("x"), rounded_mean("x", 3)).first()) == (
        total,
        mean,
    )


def test_date_and_hour_use_utc_including_before_epoch(spark):
    timestamps = [
        timestamp_at(),
        timestamp_at(-0.001),
        timestamp_at(30, days=1.25),
        timestamp_at(-0.001, days=-20155),
    ]
    actual = evaluate_expressions(
        spark, "at timestamp", timestamps, utc_date("at"), utc_hour("at")
    )
    assert actual == {ts: (ts.date(), ts.hour) for ts in timestamps}


def test_clock_minutes_between_truncates_timestamps_to_seconds(spark):
    booked_at = lit(timestamp_at() + timedelta(seconds=0.9))
    expected_minutes = {
        timestamp_at() + timedelta(seconds=1): 0.02,
        timestamp_at(): 0.0,
        timestamp_at(-1.5): -1.5,
        None: None,
    }
    assert (
        evaluate_expressions(
            spark,
            "at timestamp",
            expected_minutes,
            clock_minutes_between(booked_at, "at"),
        )
        == expected_minutes
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2025, 1, 2), date(2025, 1, 1))


def test_fingerprints_differ_if_and_only_if_a_field_differs(spark):
    distinct_records = [
        *[
            {},
            {"ride_id": ""},
            {"ride_id": "a"},
            {"confirmation_number": "a"},
            {"ride_id": "ab"},
        ],
        *[
            {"ride_id": "a", "confirmation_number": "b"},
            {"rating": 0.0},
            {"rating": 1e-300},
        ],
        *[
            {"pickup_timestamp": timestamp_at() + timedelta(microseconds=micros)}
            for micros in (0, 1)
        ],
    ]
    rides_df = spark.createDataFrame(
        make_arrow_table(RIDE_TYPES, [*distinct_records * 2, {"rating": -0.0}])
    )
    assert rides_df.select(fingerprint()).distinct().count() == len(distinct_records)
