"""Tests for parsing poll responses into validated rows. The malformed payloads are synthetic."""

import json

from pyspark.sql.functions import inline

from kerbside.analytics.source_health import detect_schema_drift
from kerbside.feed import cleaning, polls, validation
from kerbside.model import FIELDS, PREDICTION_COLUMNS, TEXT_FIELDS
from kerbside.sources.capture import POLL_SCHEMA
from kerbside.sources.logs import MESSAGE_SCHEMA
from tests.compare import assert_same_rows, collect_rows
from tests.rows import as_json, at, create_df, message, messages, poll, make_prediction

INVALID_PAYLOADS = {
    None: "missing",
    "": "missing",
    " \n": "missing",
    " null ": "failed_fetch",
    "[ ]": "empty",
    '[{"vehicleId": "V1"}': "malformed",
    '[{"vehicleId": "V1"}] x': "malformed",
    '[{"vehicleId": "V1"}, 7]': "malformed",
    '[{"vehicleId": "V1"}, ""]': "malformed",
    '[[{"vehicleId": "V1"}]]': "malformed",
    "{'vehicleId': 'V1'}": "malformed",
    "{},{}": "malformed",
    "null null": "malformed",
    "<html>Busy</html>": "malformed",
    '""': "malformed",
    "7": "malformed",
}


def collect_cleaned_values(spark, elements: list, column: str) -> list:
    return [
        row[column]
        for row in cleaning.clean(messages(spark, [elements]))
        .orderBy("element_index")
        .collect()
    ]


def test_failed_poll_is_published_as_json_null(spark):
    responses = [
        poll(1, '[{"a": 1}, null]'),
        poll(2, '{"notice": "closed"}'),
        poll(3, "null"),
        poll(4, '{"error": "busy"}', http_status=429),
        poll(5, None, http_status=None, elapsed_ms=None),
        poll(6, "[{"),
        poll(7, None),
    ]
    published_df = polls.to_raw_messages(
        create_df(spark, responses, POLL_SCHEMA)
    ).orderBy("msg_offset")
    assert collect_rows(published_df.select("failed", "element_count", "payload")) == [
        (False, 2, b'[{"a": 1}, null]'),
        (False, None, b'{"notice": "closed"}'),
        (False, None, b"null"),
        *[(True, None, b"null")] * 4,
    ]


def test_explodes_arrays_and_treats_single_object_as_one_element(spark):
    cleaned_df = cleaning.clean(
        messages(
            spark, [[None, {"vehicleId": "A"}, {"VehicleId": "B"}], {"vehicleId": "C"}]
        )
    )
    expected = [(0, 0, None), (0, 1, "A"), (0, 2, None), (1, 0, "C")]
    assert_same_rows(
        collect_rows(cleaned_df.select("msg_offset", "element_index", "vehicleid")),
        expected,
    )


def test_every_message_yields_rows_or_rejection_reason(spark):
    raw_df = messages(spark, [*INVALID_PAYLOADS, "[null]"])
    expected = [
        (reason, None if text is None else text.encode())
        for text, reason in INVALID_PAYLOADS.items()
    ]
    assert_same_rows(
        collect_rows(cleaning.unusable_messages(raw_df).select("reason", "payload")),
        expected,
    )
    assert_same_rows(
        collect_rows(cleaning.clean_with_errors(raw_df).select("reason", "payload")),
        [*expected, (None, None)],
    )
    assert collect_rows(cleaning.clean(raw_df).select("msg_offset")) == [
        (len(INVALID_PAYLOADS),)
    ]


def test_countdown_is_truncated_toward_zero_and_must_be_int32(spark):
    seconds_to_minutes = {
        -61: -1,
        -59: 0,
        299: 4,
        300: 5,
        2**31 - 1: 35_791_394,
        2**31: None,
        10**40: None,
    }
    seconds_to_minutes |= {120.0: None, "120": None, True: None, None: None}
    elements = [
        {"timeToStation": seconds, "vehicleId": "kept"}
        for seconds in seconds_to_minutes
    ]
    assert collect_cleaned_values(spark, elements, "timetostation") == list(
        seconds_to_minutes.values()
    )
    assert set(collect_cleaned_values(spark, elements, "vehicleid")) == {"kept"}


def test_duplicate_json_keys_in_countdown_invalidate_only_that_field(spark):
    duplicate_key_json = '{"timeToStation": {"a": {"x": 1, "x": 2}, "vehicleId": "inner"}, "vehicleId": "a"}'
    raw_df = messages(
        spark,
        [
            f'[{duplicate_key_json}, {{"vehicleId": "b", "timeToStation": 60}}, null, {{"timeToStation": "60"}}]'
        ],
    )
    cleaned_df = (
        cleaning.clean(raw_df)
        .orderBy("element_index")
        .select("vehicleid", "timetostation")
    )
    assert collect_rows(cleaned_df) == [
        ("a", None),
        ("b", 1),
        (None, None),
        (None, None),
    ]
    assert cleaning.unusable_messages(raw_df).isEmpty()
    assert cleaning.clean(
        messages(spark, [f"[{duplicate_key_json}, 7]", f"[{duplicate_key_json}] x"])
    ).isEmpty()
    errors_df = validation.decode(messages(spark, [duplicate_key_json])).select(
        inline("faults")
    )
    assert collect_rows(errors_df) == [("timetostation", "bad_integer", None)]


def test_non_string_values_in_text_fields_become_compact_json(spark):
    elements = [
        {"towards": value}
        for value in (" As Is ", 25, True, {"b": [1, None], "a": "é"}, "null", None)
    ]
    assert collect_cleaned_values(spark, elements, "towards") == [
        " As Is ",
        "25",
        "true",
        '{"b":[1,null],"a":"é"}',
        "null",
        None,
    ]


def test_clean_messages_include_all_fields_and_round_trip(spark):
    elements = [
        as_json(
            make_prediction(towards='"\\\n\U0001f68f', timestamp_fetch=at(0.123456))
        ),
        None,
    ]
    elements += [
        {"timeToLive": timestamp}
        for timestamp in ("0001-01-01T00:00:00Z", "2025-03-30T01:30:00Z", "9999-12-31")
    ]
    cleaned_df = cleaning.clean(messages(spark, [elements]))
    encoded_df = cleaning.to_clean_messages(cleaned_df)
    field_names = [field.json_name for field in FIELDS]
    assert [list(json.loads(row.payload)) for row in encoded_df.collect()] == [
        field_names
    ] * len(elements)
    for decode in (cleaning.from_clean_messages, validation.decode):
        assert_same_rows(
            collect_rows(decode(encoded_df).select(cleaned_df.columns)),
            collect_rows(cleaned_df),
        )


def test_validation_reports_every_invalid_field(spark):
    invalid_payload = as_json(
        make_prediction(vehicleid="v" * 51 + " "),
        timeToStation="3",
        timeToLive="2024-13-01T00:00:00Z",
    )
    decoded_df = validation.decode(
        messages(
            spark, [invalid_payload, [{}], "null", None, {}, {"timeToStation": None}]
        )
    )
    assert_same_rows(
        collect_rows(
            validation.get_rejected_messages(decoded_df).select(
                "msg_offset", inline("faults")
            )
        ),
        [
            (0, "vehicleid", "too_long", 51),
            (0, "timetostation", "bad_integer", None),
            (0, "timetolive", "bad_time", None),
            *[(offset, "payload", "not_object", None) for offset in (1, 2, 3)],
        ],
    )
    assert (
        collect_rows(
            validation.get_valid_predictions(decoded_df).select(*PREDICTION_COLUMNS)
        )
        == [(None,) * 9] * 2
    )


def test_text_may_exceed_max_length_only_by_trailing_spaces(spark):
    def make_text_fields(suffix: str) -> dict:
        return {
            field.column: "\U0001f68f" * (field.max_length - 1) + suffix
            for field in TEXT_FIELDS
        }

    messages_df = messages(
        spark,
        [
            as_json(make_prediction(**make_text_fields(suffix)))
            for suffix in ("x", "    ", "xx", " \t")
        ],
    )
    valid_df = (
        validation.get_valid_predictions(validation.decode(messages_df))
        .orderBy("msg_offset")
        .select(*make_text_fields(""))
    )
    assert [row.asDict() for row in valid_df.collect()] == [
        make_text_fields("x"),
        make_text_fields(" "),
    ]


def test_peek_returns_lowest_offset_at_or_after_start_time(spark):
    messages_df = create_df(
        spark,
        [message(1, "early", at(-1)), message(3, "[]", at(0)), message(2, " x", at(9))],
        MESSAGE_SCHEMA,
    )
    assert collect_rows(cleaning.peek(messages_df, at(0))) == [(2, at(9), " x")]
    assert cleaning.peek(messages_df, at(10)).isEmpty()


def test_schema_drift_distinguishes_strings_from_other_json_types(spark):
    payloads = [
        r'[{"a": "7", "b": "{}", "q\"\\": "\\", "towards": null}, "{\"skipped\": 1}", [{"skipped": 1}], 7]',
        '{"a": "first", "a": 7.5, "b": {"a": 1, "a": 2}, "": [], "c": false}',
        '[{"skipped": 1}',
    ]
    assert_same_rows(
        collect_rows(
            detect_schema_drift(messages(spark, payloads)).select(
                "field_name", "json_type", "objects", "declared"
            )
        ),
        [
            ("a", "string", 1, False),
            ("b", "string", 1, False),
            ('q"\\', "string", 1, False),
            ("towards", "null", 1, True),
            ("a", "number", 1, False),
            ("b", "object", 1, False),
            ("", "array", 1, False),
            ("c", "boolean", 1, False),
        ],
    )
