"""Tests for the timestamp, JSON and text functions. The malformed inputs are synthetic."""

import json
from datetime import UTC, datetime, timedelta, timezone
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import array, array_size, col, struct

from kerbside.functions import clock
from kerbside.functions.json_text import parse_json_elements, decode_utf8
from kerbside.functions.text import normal_name, unpadded_length
from kerbside.model import TIME
from tests.rows import evaluate_expression


def to_local_time(utc_time: datetime, zone: str) -> datetime:
    return utc_time.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).replace(tzinfo=None)


@pytest.mark.parametrize(
    ("zone", "moment"),
    [
        ("Europe/London", "2024-10-25T12:00:00"),
        ("Europe/London", "2024-10-27T00:00:00"),
        ("Europe/London", "2024-10-27T00:00:00.5"),
        ("Europe/London", "2024-10-27T00:59:59.999999"),
        ("Europe/London", "2024-10-27T01:00:00"),
        ("Europe/London", "2024-10-27T01:05:00"),
        ("Europe/London", "2024-10-27T02:00:00"),
        ("Europe/London", "2025-03-30T01:00:00"),
        ("Australia/Lord_Howe", "2024-04-06T15:10:00"),
        ("UTC", "2024-10-27T01:05:00"),
    ],
)
def test_timestamps_are_compared_in_local_time(spark, zone, moment):
    moment = datetime.fromisoformat(moment)
    timestamps = [
        moment + timedelta(minutes=m, microseconds=us)
        for m in range(-130, 131, 5)
        for us in (-1, 0, 1)
    ]
    comparisons = array(
        clock.is_before("value", moment, zone), clock.is_after("value", moment, zone)
    )
    local_now = to_local_time(moment, zone)
    assert evaluate_expression(spark, comparisons, timestamps, TIME) == [
        [to_local_time(t, zone) < local_now, to_local_time(t, zone) > local_now]
        for t in timestamps
    ]


def test_timestamp_arithmetic_ignores_dst_gap_in_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 30, 1, 30, 0, 1)
    seconds_since_midnight = clock.seconds_between(
        clock.time_literal(datetime(2025, 3, 30)), "value"
    )
    results = struct(
        seconds_since_midnight,
        clock.from_epoch_micros(clock.epoch_micros("value")),
        clock.to_local("value"),
    )
    assert evaluate_expression(spark, results, [dst_gap_time], TIME) == [
        (5400.000001, dst_gap_time, dst_gap_time + timedelta(hours=1))
    ]


def test_offset_aware_datetime_is_converted_to_utc():
    assert clock.as_utc(
        datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    ) == datetime(2024, 1, 1, 10)


def test_source_timestamps_are_parsed_to_utc_with_millisecond_precision(spark):
    noon = datetime(2024, 10, 25, 12)
    expected = {
        "2024-10-25T12:00:00Z": noon,
        "2024-10-25T12:00:00ZZ": noon,
        "2024-10-25T12:00:00": noon,
        "2024-10-25T13:00:00+01:00": noon,
        "2024-10-25T08:30:00-0330": noon,
        "20241025T120000Z": noon,
        "20241025T1300+0100": noon,
        "2024-10-25T12:00:00,5Z": noon.replace(microsecond=500_000),
        "2024-10-25T12:00:00.9999999Z": noon.replace(microsecond=999_000),
        "2025-03-30T01:30:00Z": datetime(2025, 3, 30, 1, 30),
        **dict.fromkeys(
            [
                "2024-02-30T12:00:00Z",
                "2024-10-25T25:00:00Z",
                "2024",
                "12:00",
                "now",
                "",
                None,
            ]
        ),
    }
    assert evaluate_expression(
        spark, clock.parse_utc_millis(col("value")), list(expected)
    ) == list(expected.values())


def test_parse_wall_clock_ignores_utc_offset(spark):
    inputs = [
        "20241025T120000,25Z",
        "2024-10-25T12:00:00.250Z",
        "2024-10-25T12:00:00.250-05:00",
    ]
    inputs += ["2024-10-25T12:00:00.250ZZ", "soon"]
    expected = datetime(2024, 10, 25, 12, 0, 0, 250_000)
    assert evaluate_expression(spark, clock.parse_wall_clock(col("value")), inputs) == [
        *[expected] * 3,
        None,
        None,
    ]


def test_json_parsing_matches_strict_parser(spark):
    def count_elements(text: str) -> int | None:
        try:
            value = json.loads(text, parse_constant=int)
        except ValueError:
            return None
        return len(value) if isinstance(value, list) else 1

    inputs = [
        "",
        " ",
        "null",
        "NaN",
        "[1] x",
        "[1][2]",
        "[1],[2]",
        "1,2",
        "1],[2",
        "{'a':1}",
        "[01]",
        "[1,]",
        '"\t"',
    ]
    inputs += [
        '[1]]} {"parts":[[1]',
        '[1]],"parts":[[2]',
        '{"a":1,"a":2}',
        " [ ] ",
        '"[1]"',
        "[[1],[2]]",
        "tru",
    ]
    rng = Random(1)
    for valid_json in (
        '[{"a": "x\\"y", "b": [1.5e3, null]}, true, -2]',
        '{"a": {"b": []}, "c": "]"}',
    ):
        for _ in range(400):
            position = rng.randrange(len(valid_json) + 1)
            inputs.append(
                valid_json[:position]
                + rng.choice(["", *'[]{},:" \\0'])
                + valid_json[position + rng.randrange(3) :]
            )
    counts = evaluate_expression(
        spark, array_size(parse_json_elements(col("value"))), inputs
    )
    assert dict(zip(inputs, counts, strict=True)) == {
        text: count_elements(text) for text in inputs
    }


def test_invalid_utf8_bytes_are_replaced(spark):
    assert evaluate_expression(
        spark, decode_utf8("value"), [b"a\xffb", "é".encode(), None], "binary"
    ) == ["a�b", "é", None]


def test_length_counts_code_points_without_trailing_spaces(spark):
    assert evaluate_expression(
        spark, unpadded_length("value"), ["\U0001f68f  ", " a\t", "é", None]
    ) == [1, 3, 2, None]


def test_normalizes_name_case_whitespace_and_unicode(spark):
    names = ["Café Row", " CAFÉ \t row\n", "Cafe Row", None]
    assert evaluate_expression(spark, normal_name("value"), names) == [
        "café row",
        "café row",
        "cafe row",
        None,
    ]
