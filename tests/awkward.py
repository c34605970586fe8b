"""A synthetic capture with a high rate of edge cases.

Timestamps fall on a 30-second grid or one microsecond off it, so ties and gaps exactly at a rule's threshold
are common. The data is skewed, with a third of the rows on one vehicle and station, and any field may be null.
"""

import json
from datetime import datetime, timedelta
from functools import cache
from operator import itemgetter
from pathlib import Path
from random import Random

from kerbside.model import PREDICTION_COLUMNS
from kerbside.sources.capture import HISTORY_SCHEMA, POLL_SCHEMA, STORED_SCHEMA
from tests.rows import (
    as_json,
    at,
    write_parquet_atomically,
    message,
    poll,
    make_prediction,
)

_LOG_SCHEMA = "msg_offset bigint, arrived_at timestamp_ntz, payload binary"
SCHEMAS = {
    "poll_responses": POLL_SCHEMA,
    "raw_messages": _LOG_SCHEMA,
    "clean_messages": _LOG_SCHEMA,
    "prediction_log": HISTORY_SCHEMA,
    "stored_arrivals": STORED_SCHEMA,
}

# Polling windows as (start, minutes), spanning noon, the autumn DST change, midnight and the spring DST change.
TIME_RANGES = (
    (datetime(2024, 10, 25, 11, 45), 40),
    (datetime(2024, 10, 26, 23, 50), 90),
    (datetime(2024, 10, 27, 23, 45), 30),
    (datetime(2025, 3, 30, 0, 50), 20),
)
LINES = ("25", "8", "025", "N9")
VEHICLES = ("V1", "V2", "V3", "v1", "")
STATIONS = (
    "Café Row",
    "Café  row",
    "Birch Hill",
    "Cedar Gate",
    "\U0001f68f",
    "Ａsh Lane",
)
DESTINATIONS = ("Yew Green", "Yew Green", "Yew Green", "Yew Green", "Willow End", "")
DIRECTIONS = (
    *["Birch Hill"] * 20,
    "null",
    "NULL",
    "",
    'a, "b"',
    "x" * 150,
    "x" * 150 + "  ",
    "x" * 151,
)

# Deliberately corrupted or empty payloads.
UNUSABLE_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '[{"vehicleId": "V1"',
    "<html>Busy</html>",
    "[1, {}]",
    "{} x",
)


@cache
def tables() -> dict[str, list[dict]]:
    """Return the rows of each table in arrival order."""
    rng = Random(1)
    return {
        "poll_responses": _generate_poll_responses(rng),
        "raw_messages": _generate_raw_messages(rng),
        "clean_messages": _generate_clean_messages(rng),
        "prediction_log": [
            {"log_id": 7 * i - 50} | row
            for i, row in enumerate(_generate_predictions(rng, 3000))
        ],
        "stored_arrivals": [
            {"row_id": 3 * i} | row
            for i, row in enumerate(_generate_predictions(rng, 1000))
        ],
    }


def write_capture(folder: Path, rows_by_table: dict[str, list[dict]]) -> None:
    """Write every table of a capture. Tables missing from ``rows_by_table`` are written empty."""
    for table, schema in SCHEMAS.items():
        write_parquet_atomically(
            folder / f"{table}.parquet", rows_by_table.get(table, []), schema
        )


def split_into_batches(table: str) -> list[list[dict]]:
    """Split a table into three batches whose boundaries fall inside polling windows."""
    rows = tables()[table]
    first_split = len(rows) * 3 // 20
    second_split = len(rows) * 8 // 20
    return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]


def _generate_predictions(rng: Random, count: int) -> list[dict]:
    rows = [
        _random_prediction(rng) for _ in range(count)
    ] + _generate_bunched_vehicles()
    duplicates = [
        row
        | {"arrived_at": row["arrived_at"] + _random_duration(rng, 0, 30, 600, 200_000)}
        for row in rows[::15]
    ]
    return sorted(rows + duplicates, key=itemgetter("arrived_at"))


def _generate_bunched_vehicles() -> list[dict]:
    """Generate three vehicles at three stations, with headways at and just above the bunching threshold."""
    arrivals = [
        (vehicle, station, at(90 * stop_index + offset_seconds))
        for vehicle, offset_seconds in (("C1", 0), ("C2", 120), ("C3", 240.000001))
        for stop_index, station in enumerate(STATIONS[:3])
    ]
    return [
        make_prediction(
            linename="Convoy",
            vehicleid=vehicle,
            stationname=station,
            timestamp_fetch=ts,
            expectedarrival=ts,
        )
        for vehicle, station, ts in arrivals
    ]


def _random_prediction(rng: Random) -> dict:
    start, minutes = rng.choice(TIME_RANGES)
    polled_at = start + timedelta(seconds=30 * rng.randrange(2 * minutes))
    lead_time = _random_duration(rng, -90, 0, 30, 60, 60, 90, 120, 240, 270, 300, 600)
    row = {
        **_random_approach(rng),
        "arrived_at": polled_at
        + _random_duration(rng, -15, 0, 0, 0, 1e-6, 15, 30, 300, 330, 3600),
        "destinationname": rng.choice(DESTINATIONS),
        "timetostation": int(lead_time.total_seconds() / 60),
        "expectedarrival": polled_at
        + lead_time
        + _random_duration(rng, *[0] * 9, 1e-6),
        "timestamp_fetch": polled_at + _random_duration(rng, *[0] * 9, 1e-6),
        "towards": rng.choice(DIRECTIONS),
        "timetolive": polled_at
        + lead_time
        + _random_duration(rng, *[30] * 8, 0, -120, 3600, 13_000_000),
    }
    return row | {column: None for column in PREDICTION_COLUMNS if rng.random() < 0.02}


def _random_approach(rng: Random) -> dict:
    draw = rng.random()
    if draw < 1 / 3:
        line = LINES[0]
        vehicle = VEHICLES[0]
        station = STATIONS[0]
    elif draw < 0.95:
        line, vehicle, station = map(rng.choice, (LINES, VEHICLES, STATIONS))
    else:
        line = "Island"
        vehicle = "V9"
        station = rng.choice(("Pier", "Lighthouse", "Dunes"))
    return {"linename": line, "vehicleid": vehicle, "stationname": station}


def _random_duration(rng: Random, *seconds: float) -> timedelta:
    return timedelta(seconds=rng.choice(seconds))


def _generate_response_bodies(rng: Random) -> list[tuple[datetime, str | None]]:
    rows = _generate_predictions(rng, 1500)
    responses = []
    for start in range(0, len(rows), 5):
        countdowns = (-61, -59, 0, 45, 130, 299, 300, 12.5, "12", 3_000_000_000, None)
        elements = [
            as_json(row, timeToStation=rng.choice(countdowns))
            for row in rows[start : start + 5]
        ]
        payload = rng.choice(
            [*[elements] * 8, [None, *elements], elements[0] | {"extra": {"a": [True]}}]
        )
        body = (
            rng.choice(UNUSABLE_PAYLOADS)
            if rng.random() < 0.15
            else json.dumps(payload)
        )
        responses.append((rows[start]["arrived_at"], body))
    return responses


def _generate_poll_responses(rng: Random) -> list[dict]:
    responses = []
    for requested_at, body in _generate_response_bodies(rng):
        line = rng.choice(LINES[:2])
        for _ in range(rng.choice((1, 1, 1, 2, 3))):
            status = rng.choice((*[200] * 9, 304, 404, 503, None))
            elapsed = rng.choice((None, 10_000, *range(100, 130)))
            metadata = {
                "linename": line,
                "requested_at": requested_at,
                "http_status": status,
                "elapsed_ms": elapsed,
            }
            responses.append(poll(len(responses), body, **metadata))
    return responses + responses[::20] + responses[:1] * 50


def _generate_raw_messages(rng: Random) -> list[dict]:
    return [
        message(2 * i, body, arrived_at)
        for i, (arrived_at, body) in enumerate(_generate_response_bodies(rng))
    ]


def _generate_clean_messages(rng: Random) -> list[dict]:
    invalid_overrides = (
        {"timeToStation": "due"},
        {"timeToStation": 1.5, "timestamp": "2024-02-30T00:00:00Z"},
        {"lineName": 25},
    )
    messages = []
    for offset, row in enumerate(_generate_predictions(rng, 1000)):
        payload = as_json(row, **rng.choice((*[{}] * 40, *invalid_overrides)))
        messages.append(
            message(
                offset,
                rng.choice(UNUSABLE_PAYLOADS) if rng.random() < 0.04 else payload,
                row["arrived_at"],
            )
        )
    return messages
