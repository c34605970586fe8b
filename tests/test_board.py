"""Tests for live board filtering, formatting and CSV export."""

from datetime import datetime, timedelta

from kerbside.feed.board import (
    LABELS,
    BoardRules,
    format_for_display,
    build_live_board,
    select_board_rows,
)
from kerbside.feed.expiry import drop_expired
from kerbside.plans.moments import SNAPSHOT_AT, NOON
from kerbside.sources.board_csv import read_board, write_board
from tests.compare import assert_same_rows, collect_rows, collect_sorted_values
from tests.rows import at, make_prediction, stored


def shown(spark, rows: list[dict], as_of: datetime = NOON, **rules) -> list[int]:
    return collect_sorted_values(
        select_board_rows(stored(spark, rows), as_of, ["row_id"], BoardRules(**rules)),
        "row_id",
    )


def make_predictions_per_vehicle(column: str, values: list) -> list[dict]:
    return [
        make_prediction(vehicleid=f"V{index}", **{column: value})
        for index, value in enumerate(values)
    ]


def test_shows_only_vehicles_within_horizon(spark):
    rows = make_predictions_per_vehicle("timetostation", [-3, 4, 5, None])
    assert shown(spark, rows) == [1, 2]
    assert shown(spark, rows, horizon_minutes=6) == [1, 2, 3]


def test_line_names_are_compared_exactly(spark):
    rows = make_predictions_per_vehicle("linename", ["8", "73", "08", "8 ", None])
    assert shown(spark, rows) == [1, 2]
    assert shown(spark, rows, lines=None) == [1, 2, 3, 4]


def test_rows_expiring_now_or_with_null_ttl_are_hidden_but_not_evicted(spark):
    rows = make_predictions_per_vehicle(
        "timetolive", [at(-1e-6), at(0), at(1e-6), None]
    )
    assert shown(spark, rows) == [3]
    assert collect_sorted_values(drop_expired(stored(spark, rows), NOON), "row_id") == [
        2,
        3,
        4,
    ]


def test_falls_back_to_older_row_when_latest_is_beyond_horizon(spark):
    assert shown(
        spark,
        [make_prediction(timestamp_fetch=at(-30)), make_prediction(timetostation=6)],
    ) == [1]


def test_null_fetch_time_ranks_as_latest_and_highest_row_id_breaks_ties(spark):
    assert shown(spark, [make_prediction(timestamp_fetch=None), make_prediction()]) == [
        1
    ]
    assert shown(
        spark, [make_prediction(vehicleid=None), make_prediction(vehicleid=None)]
    ) == [2]


def test_dst_overlap_is_compared_in_local_time_unless_overridden(spark):
    before_transition = SNAPSHOT_AT - timedelta(minutes=6)
    after_transition = SNAPSHOT_AT - timedelta(minutes=1)
    future_expiry = SNAPSHOT_AT + timedelta(minutes=2)
    rows = [
        make_prediction(timestamp_fetch=before_transition, timetolive=future_expiry),
        make_prediction(timestamp_fetch=after_transition, timetolive=future_expiry),
        make_prediction(vehicleid="gone", timetolive=before_transition),
    ]
    assert shown(spark, rows, SNAPSHOT_AT) == [1, 3]
    assert shown(spark, rows, SNAPSHOT_AT, clock="UTC") == [2]


def test_board_shows_local_times_and_replaces_literal_null_direction_with_dash(spark):
    board_df = build_live_board(
        stored(spark, make_predictions_per_vehicle("towards", ["null", "NULL", None])),
        NOON,
        ["row_id"],
    )
    expected = [
        (direction, datetime(2024, 10, 25, 13, 2)) for direction in ("-", "NULL", None)
    ]
    assert (
        collect_rows(board_df.orderBy("vehicleid").select("towards", "expectedarrival"))
        == expected
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    edge_cases = [
        None,
        "",
        " ",
        ' "a", b ',
        "back\\slash\\",
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "#é\U0001f68f",
        '""',
        "\\N",
    ]
    rows = [
        make_prediction(
            vehicleid=text, destinationname=text, expectedarrival=at(0.000001)
        )
        for text in edge_cases
    ]
    board_df = build_live_board(
        stored(spark, [*rows, make_prediction(linename="8", expectedarrival=None)]),
        NOON,
        ["row_id"],
    )
    write_board(board_df, f"{tmp_path}/board")
    assert_same_rows(
        collect_rows(read_board(spark, f"{tmp_path}/board")),
        collect_rows(format_for_display(board_df)),
    )
    (line_8_csv,) = tmp_path.glob("board/line=8/*.csv")
    assert line_8_csv.read_text().splitlines()[0] == ",".join(LABELS.values())
