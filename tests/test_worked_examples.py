"""Boundary tests for the history analytics, using hand-computed results on both sides of each threshold."""

from kerbside.analytics import (
    board_history,
    revisions,
    service,
    source_health,
    store_audit,
    visits,
)
from kerbside.sources.capture import POLL_SCHEMA
from tests.compare import assert_same_rows, collect_rows
from tests.rows import at, create_df, history, poll, make_prediction

MICROSECOND = 1e-6


def make_timed_prediction(
    fetch_seconds: float, expected_seconds: float, **fields: object
) -> dict:
    return make_prediction(
        timestamp_fetch=at(fetch_seconds),
        expectedarrival=at(expected_seconds),
        **fields,
    )


def make_arrival(vehicle_id: str, arrival_seconds: float, **fields: object) -> dict:
    return make_timed_prediction(
        arrival_seconds, arrival_seconds, vehicleid=vehicle_id, **fields
    )


def assert_selected_rows(result_df, columns: str, expected: list[tuple]) -> None:
    assert_same_rows(collect_rows(result_df.select(*columns.split())), expected)


def test_headways(spark):
    rows = [
        make_arrival("A", 0),
        make_arrival("B", 0),
        make_arrival("A", 1800),
        make_arrival("C", 3600 + MICROSECOND),
        make_timed_prediction(3640, 3700, vehicleid="just reached"),
        make_timed_prediction(3650, 3710 + MICROSECOND, vehicleid="not reached"),
        make_arrival("D", 3720, destinationname="Willow End"),
        *(make_arrival(vehicle_id, 3730, destinationname=None) for vehicle_id in "EF"),
        make_arrival("G", 3750.5),
    ]
    assert_selected_rows(
        service.headways(visits.arrivals(history(spark, rows))),
        "visit_id previous_vehicleid headway_seconds",
        [
            (2, "A", 0.0),
            (3, "B", 1800.0),
            (5, "C", 99.999999),
            (10, "just reached", 50.5),
        ],
    )


def test_transfer_waits(spark):
    line_arrivals = [
        ("25", 0),
        ("8", 60 - MICROSECOND),
        ("25", 60),
        ("12", 60),
        ("73", 60),
        ("25", 1860),
        ("8", 3660 + MICROSECOND),
    ]
    rows = [
        make_arrival(f"V{index}", seconds, linename=line)
        for index, (line, seconds) in enumerate(line_arrivals)
    ]
    rows.append(make_arrival("elsewhere", 2000, linename="8", stationname="Birch Hill"))
    assert_selected_rows(
        service.transfer_waits(visits.arrivals(history(spark, rows))),
        "visit_id next_visit_id next_linename wait_seconds",
        [
            (1, 4, "12", 60.0),
            (4, 6, "25", 1800.0),
            (5, 6, "25", 1800.0),
            *((visit_id, *[None] * 3) for visit_id in (2, 3, 6, 7, 8)),
        ],
    )


def test_vanished_predictions(spark):
    report_seconds_by_line = {
        "too soon": 60 - MICROSECOND,
        "from": 60,
        "until": 300,
        "too late": 300 + MICROSECOND,
    }
    rows = [
        *(
            make_timed_prediction(0, 60 + MICROSECOND, linename=line, timetostation=5)
            for line in report_seconds_by_line
        ),
        *(
            make_arrival("other", seconds, linename=line)
            for line, seconds in report_seconds_by_line.items()
        ),
        make_timed_prediction(-300, 0, linename="until", timetostation=4),
        make_timed_prediction(0, 60, linename="from", vehicleid="reached"),
        make_timed_prediction(
            0, 900, linename="from", vehicleid="no countdown", timetostation=None
        ),
        make_arrival("incomplete", 100, linename="too soon", stationname=None),
    ]
    assert_selected_rows(
        visits.find_vanished_predictions(history(spark, rows)),
        "visit_id linename last_fetch was_due",
        [
            (2, "from", at(0), False),
            (9, "until", at(0), True),
            (11, "from", at(0), False),
        ],
    )


def test_prediction_versions(spark):
    rows = [
        make_timed_prediction(0, 900),
        make_timed_prediction(30, 900),
        make_timed_prediction(60, 930.5),
        make_timed_prediction(60, 900),
        make_timed_prediction(360, 900),
        make_timed_prediction(660 + MICROSECOND, 900),
    ]
    assert_selected_rows(
        revisions.prediction_versions(history(spark, rows)),
        "visit_id version_no valid_from valid_to predictions shift_seconds",
        [
            (1, 1, at(0), at(60), 2, None),
            (1, 2, at(60), at(60), 1, 30.5),
            (1, 3, at(60), None, 2, -30.5),
            (6, 1, at(660 + MICROSECOND), None, 1, None),
        ],
    )


def test_destination_changes(spark):
    destinations = {
        0: "Yew",
        300: None,
        600: "",
        900: "Elm",
        930: "elm",
        1230 + MICROSECOND: "Oak",
    }
    rows = [
        make_timed_prediction(seconds, 2000, destinationname=destination)
        for seconds, destination in destinations.items()
    ]
    rows += [
        make_timed_prediction(
            seconds, 2000, destinationname=destination, stationname="B"
        )
        for seconds, destination in ((600, "Yew"), (900, "Elm"))
    ]
    assert_selected_rows(
        revisions.destination_changes(history(spark, rows)),
        "changed_at old_destination new_destination stations",
        [(at(900), "Yew", "Elm", 2), (at(930), "Elm", "elm", 1)],
    )


def test_feed_outages(spark):
    polls = [
        *[poll(1, http_status=500)] * 2,
        poll(2, http_status=399),
        poll(3, http_status=400),
        poll(4, linename="8"),
        poll(500, http_status=599),
        poll(501, "[{"),
        poll(502, "null", http_status=600),
        poll(503, None),
        poll(504, http_status=None),
    ]
    assert_selected_rows(
        source_health.feed_outages(create_df(spark, polls, POLL_SCHEMA)),
        "first_poll_id started_at last_failed_at failed_polls recovered_at",
        [
            (3, at(90), at(15_030), 3, at(15_060)),
            (503, at(15_090), at(15_120), 2, None),
        ],
    )


def test_frozen_feeds(spark):
    bodies = {
        1: "[1,2]",
        3: "[1,2]",
        400: "[1,2]",
        401: "[1, 2]",
        402: None,
        403: "[1, 2]",
    }
    bodies |= {404: "[]", 405: "[]", 406: "{}", 407: "{}", 408: "[null]", 409: "[null]"}
    polls = [
        *map(poll, bodies, bodies.values()),
        poll(2, "[3]", http_status=503),
        poll(403, "[1, 2]"),
    ]
    assert_selected_rows(
        source_health.frozen_feeds(create_df(spark, polls, POLL_SCHEMA)),
        "first_poll_id ended_at polls element_count",
        [(1, at(12_000), 3, 2), (408, at(12_270), 2, 1)],
    )


def test_ignored_updates(spark):
    countdowns_by_vehicle = {
        "hidden": (5, 5, 4),
        "shown": (4, 3),
        "never due": (6, 5),
        "unknown": (None, None, 0),
    }
    rows = [
        make_prediction(vehicleid=vehicle_id, timetostation=time_to_station)
        for vehicle_id, countdowns in countdowns_by_vehicle.items()
        for time_to_station in countdowns
    ]
    rows += [
        make_prediction(linename=None),
        make_prediction(linename="8"),
        *[make_prediction(stationname=None)] * 2,
    ]
    assert_selected_rows(
        store_audit.ignored_updates(history(spark, rows)),
        "linename kept_rows ignored_rows exact_repeats changed_minutes hidden_keys",
        [("25", 4, 6, 2, 4, 2), (None, 1, 1, 0, 0, 0)],
    )


def test_board_refresh_history(spark):
    rows = [
        make_timed_prediction(
            0, 100, arrived_at=at(0), timetolive=at(120 + MICROSECOND), timetostation=4
        ),
        make_timed_prediction(
            10, 101, arrived_at=at(15 + MICROSECOND), timetolive=at(60)
        ),
        make_timed_prediction(20, 100, arrived_at=at(20), timetolive=at(900)),
        make_timed_prediction(
            30, 102, arrived_at=at(30), timetolive=at(900), timetostation=5
        ),
        make_prediction(timestamp_fetch=None, arrived_at=at(90), timetolive=at(91)),
        make_timed_prediction(40, 103, arrived_at=at(106), timetolive=at(119)),
    ]
    assert_selected_rows(
        board_history.build_refresh_history(history(spark, rows)),
        "log_id first_refresh last_refresh",
        [
            (1, at(0), at(15)),
            (2, at(30), at(45)),
            (1, at(60), at(75)),
            (5, at(90), at(90)),
            (1, at(105), at(120)),
        ],
    )


def test_arrival_notice(spark):
    rows = [
        make_timed_prediction(
            0,
            45,
            vehicleid="in time",
            arrived_at=at(1),
            timetolive=at(75 + MICROSECOND),
            timetostation=0,
        ),
        make_timed_prediction(
            0,
            45 - MICROSECOND,
            vehicleid="too late",
            arrived_at=at(31),
            timetolive=at(60),
        ),
        make_timed_prediction(0, 45, vehicleid="never shown", timetolive=None),
        make_timed_prediction(0, 61, vehicleid="not reached"),
    ]
    assert_selected_rows(
        board_history.compute_arrival_notice(history(spark, rows)),
        "vehicleid refreshes_before refreshes_after notice_seconds first_minutes",
        [
            ("in time", 3, 2, 30.0, 0),
            ("too late", 0, 1, None, None),
            ("never shown", 0, 0, None, None),
        ],
    )
