"""Test JSON decoding. All malformed and incorrectly typed payloads are synthetic."""

from collections import Counter
from datetime import timedelta

import pytest

from farelake.quality.feed_audits import extract_rescued_values, detect_schema_drift
from farelake.schema import MESSAGE_TYPES, RIDE_FIELDS
from farelake.sources.dataset import Dataset
from farelake.sources.decode import decode_files, decode_messages
from farelake.sources.feed import as_broker_records
from tests.builders import make_arrow_table, timestamp_at, make_dataframe, make_message
from tests.comparison import assert_same_table, count_row_occurrences, collect_records

pytestmark = pytest.mark.concurrent


def make_feed_df(spark, *payloads):
    rows = (make_message(offset, payload) for offset, payload in enumerate(payloads))
    return as_broker_records(
        spark.createDataFrame(make_arrow_table(MESSAGE_TYPES, rows))
    )


def decode_ride_fields(spark, *payloads) -> list[dict]:
    """Decode each payload and return its non-null ride fields."""
    rows = collect_records(
        decode_messages(make_feed_df(spark, *payloads)).sort("offset")
    )
    return [
        {name: row[name] for name in RIDE_FIELDS if row[name] is not None}
        for row in rows
    ]


def test_json_round_trip_preserves_snapshots(spark, odd_dir):
    snapshots_df = Dataset(spark, odd_dir).events().select(*RIDE_FIELDS)
    decoded_df = decode_messages(make_feed_df(spark, *collect_records(snapshots_df)))
    assert_same_table(decoded_df.select(*RIDE_FIELDS), snapshots_df)


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_values = {
        "pickup_city_id": ["3", 12.7, 2**31, True, [1], {"id": 1}, ""],
        "total_fare": [
            "1.5",
            "1.5x",
            "NaN",
            "Infinity",
            "-INF",
            True,
            [1.5],
            {"usd": 1},
            "",
        ],
        "booking_timestamp": [
            "pending",
            "2025",
            "2025-02-30T00:00:00",
            "now",
            1741392000,
            "",
        ],
    }
    payloads = [
        {"ride_id": "r", name: value, "rating": 5}
        for name in invalid_values
        for value in invalid_values[name]
    ]
    assert decode_ride_fields(spark, *payloads) == [
        {"ride_id": "r", "rating": 5.0}
    ] * len(payloads)


def test_casts_numbers_to_strings_and_ignores_unknown_fields(spark):
    payload = {"ride_id": 17, "RIDE_ID": "x", "Rating": 5, "extra": {"ride_id": "y"}}
    assert decode_ride_fields(spark, payload) == [{"ride_id": "17"}]


def test_string_fields_preserve_numeric_literals_and_reject_other_types(spark):
    numeric_literals = ["12345678901.0", "12.50", "-1E+3", "9" * 30]
    other_literals = ["true", "false", '{"a": 1, "ride_id": 5}', "[1]"]
    payloads = (
        b'{"ride_id" : %s, "rating": 5}' % literal.encode()
        for literal in numeric_literals + other_literals
    )
    expected = [{"ride_id": literal, "rating": 5.0} for literal in numeric_literals] + [
        {"rating": 5.0}
    ] * 4
    assert decode_ride_fields(spark, *payloads) == expected


def test_preserves_json_inside_strings_and_nulls_infinite_numbers(spark):
    embedded_json = {"pickup_address": '{"ride_id": 1.50, "driver_id": true}'}
    assert decode_ride_fields(
        spark, embedded_json, b'{"ride_id": "r", "total_fare": 1e999}'
    ) == [embedded_json, {"ride_id": "r"}]


def test_skips_non_object_array_elements_without_dropping_objects(spark):
    content = '[{"ride_id": "a1"}, 5, null, "x", [{"ride_id": "y"}], {"ride_id": 2.50}]'
    decoded_df = decode_files(
        make_dataframe(spark, "file_name string, content string", [("f", content)])
    )
    assert count_row_occurrences(decoded_df, "file_position", "ride_id") == Counter(
        [(0, "a1"), (5, "2.50")]
    )


def test_timestamps_default_to_utc_unless_offset_is_given(spark):
    expected_timestamps = {
        "2025-03-08T00:00:00": timestamp_at(),
        "2025-03-08 00:01:00": timestamp_at(1),
        "2025-03-08T00:00:00.000001Z": timestamp_at() + timedelta(microseconds=1),
        "2025-03-08T05:30:00+05:30": timestamp_at(),
        "2025-03-07T23:00-0100": timestamp_at(),
        "2025-03-08": timestamp_at(),
    }
    actual = decode_ride_fields(
        spark, *({"pickup_timestamp": text} for text in expected_timestamps)
    )
    assert [row["pickup_timestamp"] for row in actual] == list(
        expected_timestamps.values()
    )


def test_payload_other_than_single_valid_object_decodes_to_null_row(spark):
    valid_json = b'{"ride_id": "r"}'
    payloads = [
        None,
        b"",
        b"r",
        b"7",
        b"null",
        b"{'ride_id': 'r'}",
        b'{"ride_id": "\xff"}',
    ]
    payloads += [
        valid_json[:-1],
        b"[" + valid_json + b"]",
        valid_json * 2,
        valid_json + b"," + valid_json,
        valid_json + b" x",
    ]
    payloads += [
        valid_json + b"]",
        valid_json + b"," + valid_json + b"]",
        valid_json + b",null]",
    ]
    payloads += [
        valid_json + b'], "whole": true} junk',
        valid_json + b"} junk",
        valid_json + b', "more": null',
    ]
    assert decode_ride_fields(spark, *payloads) == [{}] * len(payloads)


def test_files_decode_to_one_row_per_object_or_one_null_row_if_malformed(spark):
    files = {
        "array": '[\r\n {"ride_id": "a"},\r\n {"ride_id": "a", "rating": "x"}, {}\r\n]',
        "object": '\ufeff {"ride_id": "b"}\n',
        "cut off": '[{"ride_id": "c"}, {"ride_id": "d"}',
        "two objects": '{"ride_id": "e"}, {"ride_id": "f"}',
        "empty": "[ ]",
        "blank": " \n",
    }
    decoded_df = decode_files(
        make_dataframe(spark, "file_name string, content string", files.items())
    )
    assert count_row_occurrences(
        decoded_df, "file_name", "file_position", "ride_id"
    ) == Counter(
        [
            *[
                ("array", 0, "a"),
                ("array", 1, "a"),
                ("array", 2, None),
                ("object", 0, "b"),
            ],
            *[("cut off", 0, None), ("two objects", 0, None)],
        ]
    )


def test_schema_drift_distinguishes_json_types_and_uses_last_duplicate_key(spark):
    payload = rb'{"a":1, "b":1.0, "c":1e2, "d":"1", "e":[], "f":{"g":1}, "a":null, "\"":true, "h":-0}'
    type_counts = count_row_occurrences(
        detect_schema_drift(make_feed_df(spark, payload, b"[1]")),
        "field_name",
        "json_type",
    )
    assert dict(type_counts.elements()) == {
        "a": "null",
        "b": "number",
        "c": "number",
        "d": "string",
        "e": "array",
        "f": "object",
        '"': "boolean",
        "h": "integer",
    }
    assert type_counts.total() == 8


def test_rescued_values_match_values_dropped_by_decoding(spark):
    invalid_payload = {
        "ride_id": "r",
        "rating": "4",
        "tip_amount": None,
        "eta": 3,
        "app": {"v": [1]},
    }
    payloads = [
        invalid_payload,
        {"ride_id": 7, "rating": 4, "unused": None},
        b'{"eta": 3',
        None,
    ]
    rescued_df = extract_rescued_values(make_feed_df(spark, *payloads))
    assert count_row_occurrences(
        rescued_df, "msg_offset", "ride_id", "field_name", "raw_value", "problem"
    ) == Counter(
        [
            (0, "r", "rating", "4", "ill_typed"),
            (0, "r", "eta", "3", "unknown_field"),
            (0, "r", "app", '{"v":[1]}', "unknown_field"),
        ]
    )
