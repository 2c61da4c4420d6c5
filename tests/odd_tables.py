"""Synthetic edge-case tables with hot keys, ties, nulls, clock skew and malformed JSON.

Timestamps use coarse intervals so that ties and exact boundary values occur frequently.
"""

import random
from datetime import datetime, timedelta, timezone

from farelake.schema import RIDE_FIELDS
from tests.builders import InputTables, as_json, timestamp_at, map_files, make_message

MAPS = {
    "map_cities": [
        (1, "Velmora"),
        (1, "Velmora"),
        (2, "São Verim"),
        (3, None),
        (2**40, "Far"),
    ],
    "map_ride_statuses": [
        *[(1, "Requested"), (2, " Completed "), (2, "ended"), (3, "CANCELED")],
        *[(4, "finished"), (5, "\tcompleted"), (None, "completed")],
    ],
    "map_payment_methods": [(1, "Wallet"), (2, "Wallet"), (3, "Unknown"), (None, None)],
    "map_cancellation_reasons": [(1, "No show"), (1, None), (2, "")],
    "map_vehicle_makes": [(1, "Corvanne"), (2, "Ünder"), (2, "under")],
    "map_vehicle_types": [(1, "Economy"), (2, "Comfort")],
}
NEW_MAPS = MAPS | {
    "map_cities": [(1, "velmora"), (3, "Ostrevane"), (3, "Ostrevane ")],
    "map_ride_statuses": [
        (1, "complete"),
        (2, "Completed"),
        (3, None),
        (9, "cancelled"),
    ],
}
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"{}",
    b"[]",
    b"null",
    b"not json",
    b'{"ride_id": "cut',
    b"\xff",
]
TYPE_MISMATCHES = [
    {"pickup_city_id": "3"},
    {"duration_minutes": 12.7},
    {"total_fare": True},
    {"surge_multiplier": "1.5x"},
    {"booking_timestamp": "pending"},
    {"pickup_timestamp": 1741392000},
    {"passenger_phone": 5550100},
    {"rideId": "renamed", "app": {"version": [1, 2]}},
]


def generate_edge_case_tables(seed: int = 1, size: int = 600) -> InputTables:
    rng = random.Random(seed)
    events = [
        snapshot
        | {"ingest_seq": 3 * i - 50, "ingest_ts": _generate_arrival_time(rng, snapshot)}
        for i, snapshot in enumerate(_generate_snapshots(rng, size))
    ]
    return InputTables(
        rng.sample(events, len(events)),
        _generate_messages(
            rng, [*_generate_snapshots(rng, size // 2), *rng.sample(events, size // 20)]
        ),
        _generate_history_files(rng, size // 4),
        MAPS,
        map_files(NEW_MAPS, rank=1, active=True),
    )


def _generate_snapshots(rng: random.Random, count: int) -> list[dict]:
    snapshots = [_generate_snapshot(rng, count) for _ in range(count)]
    return snapshots + rng.sample(snapshots, count // 10)


def _generate_snapshot(rng: random.Random, num_rides: int) -> dict:
    choice = rng.choice

    def generate_skewed_key(prefix: str, cardinality: int) -> str:
        return (
            f"{prefix}-hot"
            if rng.random() < 1 / 3
            else f"{prefix}-{rng.randrange(cardinality)}"
        )

    day_offset = rng.choices(
        [-20155, -120, -60, -7, 0, 1, 30, 2200], [1, 3, 5, 10, 40, 20, 10, 1]
    )[0]
    booking_ts = timestamp_at(15 * rng.randrange(96), day_offset) + timedelta(
        microseconds=choice([0, 0, 0, 1, 999999])
    )
    pickup_ts = booking_ts + timedelta(minutes=choice([-5, 0, 0, 10, 15, 30]))
    trip_duration = timedelta(minutes=choice([-1, 0, 15, 15, 30, 45] * 9 + [5000]))
    snapshot = {
        "ride_id": choice([generate_skewed_key("r", num_rides)] * 50 + ["", " "]),
        "passenger_id": choice(
            [generate_skewed_key("p", 25)] * 30 + ["", "P-hot", "p-é"]
        ),
        "driver_id": generate_skewed_key("d", 8),
        "vehicle_id": generate_skewed_key("v", 8),
        "pickup_location_id": generate_skewed_key("place", 9),
        "dropoff_location_id": generate_skewed_key("place", 14),
        "pickup_city_id": choice([1, 1, 1, 2, 3, 9]),
        "ride_status_id": choice([1, 2, 2, 3, 3, 4, 5, 9]),
        "cancellation_reason_id": choice([None, None, None, 1, 2, 9]),
        "pickup_address": choice(['1 "Quay"\tRoad\n', "Ærø 🚕", "", "  "]),
        "pickup_latitude": choice([40.0, 40.0, 40.005, 40.011, 40.3, 89.999, -95.0]),
        "pickup_longitude": choice([-38.0, -38.0, -38.006, 179.999]),
        "dropoff_latitude": choice([40.0, 40.004, 89.9995, 0.0]),
        "dropoff_longitude": choice([-38.001, -38.001, -179.999, 0.0]),
        "distance_miles": choice([-1.0, 0.0, 1.3, 2.0, 5.0, 10.0, 20.0]),
        "duration_minutes": choice([0, 7, 30]),
        "booking_timestamp": booking_ts,
        "pickup_timestamp": pickup_ts,
        "dropoff_timestamp": pickup_ts + trip_duration,
        "surge_multiplier": choice([1.0, 1.5, 2.0, 2.35]),
        "tip_amount": choice([0.0, 0.1, 2.25]),
        "total_fare": choice([-3.5, 0.0, 0.1, 0.2, 1.01, 8.15, 8.15, 14.45, 250.99]),
    }
    for name in RIDE_FIELDS:
        if name.endswith("_id"):
            snapshot.setdefault(name, choice([1] * 12 + [2, 3, 9]))
        elif name.endswith(("fare", "rating", "subtotal")):
            snapshot.setdefault(name, choice([1.0, 3.0, 4.5]))
        elif name.startswith("passenger"):
            passenger_email = f"{snapshot['passenger_id']}@example.test"
            snapshot.setdefault(
                name, choice([passenger_email] * 70 + ["", " P-1@example.test"])
            )
        else:
            snapshot.setdefault(name, choice(["a"] * 25 + ["A", "a "]))
    pending_fields = ["driver_id", "pickup_timestamp", "dropoff_timestamp"][
        choice([0, 2, 3, 3]) :
    ]
    random_null_fields = [name for name in RIDE_FIELDS if rng.random() < 0.04]
    return snapshot | dict.fromkeys(pending_fields + random_null_fields)


def _generate_arrival_time(rng: random.Random, snapshot: dict) -> datetime:
    delay_minutes = rng.choice([-15, 0, 0, 5, 15, 60, 24 * 60, 24 * 60 + 1])
    return (snapshot["booking_timestamp"] or timestamp_at()) + timedelta(
        minutes=delay_minutes
    )


def _generate_payload(rng: random.Random, snapshot: dict) -> dict:
    payload = {name: snapshot[name] for name in RIDE_FIELDS}
    if booking_ts := payload["booking_timestamp"]:
        non_utc_ts = booking_ts.astimezone(timezone(timedelta(hours=5, minutes=30)))
        payload["booking_timestamp"] = rng.choice(
            [booking_ts.replace(tzinfo=None), non_utc_ts]
        )
    if rng.random() < 0.3:
        payload = {name: value for name, value in payload.items() if value is not None}
    return payload | (rng.choice(TYPE_MISMATCHES) if rng.random() < 0.1 else {})


def _generate_messages(rng: random.Random, snapshots: list[dict]) -> list[dict]:
    arrivals = [
        (_generate_payload(rng, snapshot), _generate_arrival_time(rng, snapshot))
        for snapshot in snapshots
    ]
    arrivals += [(payload, timestamp_at()) for payload in MALFORMED_PAYLOADS]
    offsets, messages = [7, 0, 2**40], []
    for payload, arrival_ts in arrivals:
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1] * 20 + [2, 1000])
        message = make_message(offsets[partition], payload, partition=partition)
        messages.append(
            message | {"msg_timestamp": arrival_ts, "msg_key": rng.choice([b"k", None])}
        )
    return messages


def _generate_history_files(rng: random.Random, count: int) -> dict[str, str]:
    payloads = [
        _generate_payload(rng, snapshot) for snapshot in _generate_snapshots(rng, count)
    ]
    return {
        "rides_10.json": as_json(payloads[0::3], indent=2),
        "rides_2.json": as_json(payloads[1::3], indent=1).replace("\n", "\r\n"),
        "Rides_3.json": as_json(payloads[2::3], ensure_ascii=False),
        "single.json": as_json(payloads[0], indent=2),
        "cut_off.json": as_json(payloads[:5], indent=2)[:-40],
        "none.json": "[]",
        "blank.json": " \n",
    }
