"""Generators for small random tables with many ties, boundary values and invalid records.

All data is synthetic, and the malformed text is intentional.
"""

import math
from datetime import datetime, timedelta
from random import Random

from hailgrid.layouts import LAYOUTS
from tests.samples import trip

# Covers both sides of a change in digit count, and the bounding box corners.
BASE_LOCATIONS = [
    (-73.987, 40.756),
    (-73.99, 40.745),
    (-74.0, 40.0),
    (-73.95, 40.75),
    (-75.0, 39.0),
]
EDGE_CASE_COORDINATES = [
    None,
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    1e13,
    -1e300,
    -1e-6,
    5e-6,
]
EDGE_CASE_COORDINATES += [
    9999999999999.99,
    123456789.000005,
    -72.0,
    42.0,
    -75.00000001,
    42.00000001,
]
EDGE_CASE_FARES = [
    None,
    0.0,
    -0.0,
    -4.0,
    math.nan,
    math.inf,
    2000.0,
    2000.01,
    0.001,
    8.005,
    1 / 3,
]
EDGE_CASE_KEYS = [None, "", " ", "K1", "k1 ", "ключ"]

# Year boundaries and both daylight saving time transitions, in New York and on the west coast.
BASE_TIMESTAMPS = [
    "2012-12-31 23:00",
    "2013-03-10 01:30",
    "2013-03-10 06:00",
    "2013-04-30 19:00",
]
BASE_TIMESTAMPS += [
    "2013-11-03 00:30",
    "2013-11-03 05:00",
    "2013-12-31 22:00",
    "2010-06-01 12:00",
]
# Offsets that put trips exactly on window, session and gap boundaries.
TIME_OFFSETS_SECONDS = [0, 0, 1, 300, 900, 3600, 7200]
ARRIVAL_DELAYS_SECONDS = [-1e-6, 0, 600, 600, 600, 1800.5, 21600, 21600.000001, 400_000]

EDGE_CASE_NUMBERS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "-inf",
    "N/A",
    "$7.5",
    "1d",
    "2f",
    "0x1p3",
    "１２",
]
EDGE_CASE_NUMBERS += [
    "1e999",
    "+4.",
    ".5",
    " 40.75\t",
    "-7.3987E1",
    "1_0",
    "1e",
    '"5"',
    "2147483648",
]
EDGE_CASE_TIMESTAMPS = [
    "",
    "2013",
    "2013-05",
    "2013-13-01 22:00:00 UTC",
    "2013-02-30 21:00:00 UTC",
]
EDGE_CASE_TIMESTAMPS += [
    " 2013-05-05 21:00:00 UTC",
    "2013-05-05T21",
    "2013-05-05 24:00:00 UTC",
]
EDGE_CASE_TIMESTAMPS += [
    "2013-05-05 2",
    "2013-5-5 21:00:00 UTC",
    "2013-05-05 21:00:60 UTC",
    "２０13-05",
]
EDGE_CASE_VALUES = [
    "",
    "-3",
    "+4",
    "1.5",
    "1e3",
    "NaN",
    "x",
    "007",
    "9" * 19,
    "1e999",
    "-0.0",
    "5 6",
]
EDGE_CASE_FILE_NAMES = [
    "part-00001-a.txt",
    "part-000010",
    "part-0001",
    "part-00001/part-00000",
    "é.txt",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = Random(seed)
    return {
        "trips": _with_duplicates(rng, [_random_trip(rng) for _ in range(700)]),
        "trip_feed": _random_feed(
            rng, _with_duplicates(rng, [_random_trip(rng) for _ in range(300)])
        ),
        "trip_lines": [
            {"line_id": 3 * index, "file_name": f"{rng.choice('ab')}.csv", "line": line}
            for index, line in enumerate(_random_csv_line(rng) for _ in range(700))
        ],
        "monthly_lines": [
            _random_stored_line(rng, line_id, monthly=True) for line_id in range(500)
        ],
        "total_lines": [
            _random_stored_line(rng, line_id, monthly=False) for line_id in range(1500)
        ],
        "old_run_lines": [_random_run_line(rng, line_id) for line_id in range(900)],
        "new_run_lines": [_random_run_line(rng, line_id) for line_id in range(900)],
    }


def _maybe_edge_case(rng: Random, probability: float, edge_cases: list, default):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_position(rng: Random) -> tuple:
    base_location = rng.choices(BASE_LOCATIONS, weights=[8, 4, 2, 1, 1])[0]
    step = rng.choice([0, 0, 0.000005, 0.00005, 0.0001, 0.0005])
    jittered = (
        round(degrees + step * rng.randint(-3, 3), 6) for degrees in base_location
    )
    return tuple(
        _maybe_edge_case(rng, 0.04, EDGE_CASE_COORDINATES, degrees)
        for degrees in jittered
    )


def _random_trip(rng: Random) -> dict:
    offset = timedelta(seconds=sum(rng.choices(TIME_OFFSETS_SECONDS, k=3)))
    offset += timedelta(microseconds=_maybe_edge_case(rng, 0.1, [-1, 1], 0))
    time = datetime.fromisoformat(rng.choice(BASE_TIMESTAMPS)) + offset
    return trip(
        key=_maybe_edge_case(rng, 0.1, EDGE_CASE_KEYS, f"k{rng.randrange(500)}"),
        time=_maybe_edge_case(rng, 0.03, [None], time),
        fare=_maybe_edge_case(
            rng, 0.2, EDGE_CASE_FARES, rng.choice([2.0, 2.5, 8.0, 10.0, 32.0, 40.5])
        ),
        start=_random_position(rng),
        end=_random_position(rng),
        passengers=rng.choice([1, 1, 2, 0, 255, None]),
    )


def _random_feed(rng: Random, trips: list[dict]) -> list[dict]:
    deliveries = []
    for delivery_id, trip_row in enumerate(trips):
        event_time = trip_row["pickup_datetime"] or datetime(2013, 11, 3, 1)
        received_at = event_time + timedelta(seconds=rng.choice(ARRIVAL_DELAYS_SECONDS))
        deliveries.append(
            {"delivery_id": delivery_id, "received_at": received_at, **trip_row}
        )
    return deliveries


def _random_csv_line(rng: Random) -> str:
    key, fare, time, *numeric_fields = _random_trip(rng).values()
    fare, *numeric_fields = (
        _maybe_edge_case(
            rng, 0.04, EDGE_CASE_NUMBERS, "" if value is None else repr(value)
        )
        for value in (fare, *numeric_fields)
    )
    key = _maybe_edge_case(
        rng, 0.06, ["key", "KEY", " key", "keys", "﻿key", '"a'], key or ""
    )
    time = _maybe_edge_case(
        rng, 0.15, EDGE_CASE_TIMESTAMPS, f"{time:%Y-%m-%d %H:%M:%S} UTC" if time else ""
    )
    fields = [key, fare, time, *numeric_fields]
    ragged_rows = [
        [],
        fields[:3],
        fields[:6],
        fields[:7],
        [*fields, "note", ""],
        [""] * 9,
    ]
    ragged_rows += [fields[:6] + ["", "", ""], fields[:6] + ["", "", "", "note"]]
    return ",".join(_maybe_edge_case(rng, 0.15, ragged_rows, fields))


def _random_stored_line(rng: Random, line_id: int, monthly: bool) -> dict:
    layout = _maybe_edge_case(rng, 0.03, ["other", "Routes"], rng.choice(list(LAYOUTS)))
    location = f"-73.{rng.randrange(8, 13)},40.{rng.randrange(3)}"
    key_parts = [
        _maybe_edge_case(rng, 0.1, ["", "_", "a_b", "é", "a__b", " "], location)
    ]
    if layout == "locations":
        endpoint = rng.choice(["PICKUP", "DROPOFF"])
        key_parts.insert(
            0, _maybe_edge_case(rng, 0.1, ["", "pickup", "STOP"], endpoint)
        )
    if monthly:
        month = f"{rng.randint(1, 12):02d}"
        key_parts.insert(
            0, _maybe_edge_case(rng, 0.1, ["", "00", "13", "1", "xx"], month)
        )
    value = str(rng.randint(1, 6) * (1.5 if layout == "fares" else 1))
    line = (
        _maybe_edge_case(rng, 0.05, [" ", "\t", "\f"], "")
        + "__".join(key_parts)
        + _maybe_edge_case(rng, 0.1, [" ", " \t ", "\v", ""], "\t")
        + _maybe_edge_case(rng, 0.15, EDGE_CASE_VALUES, value)
    )
    file_name = f"{layout}/run {rng.choice([1, 1, 2])}.txt"
    line = _maybe_edge_case(rng, 0.03, ["", " "], line)
    return {"line_id": line_id, "layout": layout, "file_name": file_name, "line": line}


def _random_run_line(rng: Random, line_id: int) -> dict:
    """Generate a run output line, usually seeded by ``line_id`` so that both runs mostly match."""
    stored_line = _random_stored_line(
        _maybe_edge_case(rng, 0.2, [rng], Random(line_id)), line_id, monthly=True
    )
    file_name = f"part-{rng.choice(['', '', 'r-'])}{rng.randrange(4):05d}"
    return stored_line | {
        "source_id": line_id % 2,
        "file_name": _maybe_edge_case(rng, 0.1, EDGE_CASE_FILE_NAMES, file_name),
        "line_number": rng.randrange(300),
    }
