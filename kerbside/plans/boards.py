"""Queries for the live board, its history and other views of the arrivals table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import board_history, table_views
from kerbside.feed import board
from kerbside.model import POLL_INTERVAL_SECONDS
from kerbside.plans.moments import SNAPSHOT_AT, NOON
from kerbside.session import new_scratch_path
from kerbside.sources.board_csv import read_board, write_board
from kerbside.sources.capture import prediction_log, raw_messages, stored_arrivals
from kerbside.streaming.end_to_end import FeedToBoard


def live_board(
    spark: SparkSession,
    capture: str,
    as_of: datetime = SNAPSHOT_AT,
    rules: board.BoardRules = board.TRACKED_BOARD,
) -> DataFrame:
    """Return the latest unexpired prediction under five minutes away per vehicle and station on the tracked lines."""
    return board.build_live_board(
        stored_arrivals(spark, capture).read(), as_of, ["row_id"], rules
    )


def feed_to_board(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Run the end-to-end pipeline: clean, validate and store the raw log, delete expired rows, then read the board."""
    return FeedToBoard(
        spark, raw_messages(spark, capture), new_scratch_path(spark, "feed")
    ).board_at(as_of)


def network_board_by_instant(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the board for all lines, comparing times in UTC so that no expired rows appear during a DST change."""
    return live_board(spark, capture, as_of, board.BoardRules(lines=None, clock="UTC"))


def board_export(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Write the board as CSV, partitioned by line and with display labels as headers, then read it back."""
    output_path = new_scratch_path(spark, "board")
    write_board(live_board(spark, capture, as_of), output_path)
    exported = read_board(spark, output_path)
    return exported.toDF(
        *(label.lower().replace(" ", "_") for label in exported.columns)
    )


def board_replay(
    spark: SparkSession, capture: str, as_of: datetime = NOON
) -> DataFrame:
    """Reconstruct the board for all lines at a past point in time."""
    return board_history.replay(prediction_log(spark, capture).read(), as_of)


def board_changes(
    spark: SparkSession, capture: str, as_of: datetime = NOON
) -> DataFrame:
    """Diff the board at ``as_of`` against the board one poll interval later."""
    next_poll_at = as_of + timedelta(seconds=POLL_INTERVAL_SECONDS)
    return board_history.diff_boards(
        board_replay(spark, capture, as_of), board_replay(spark, capture, next_poll_at)
    )


def stale_board_rows(
    spark: SparkSession, capture: str, as_of: datetime = NOON
) -> DataFrame:
    """Return the board rows whose countdown was stale because a newer prediction did not reach the board."""
    return board_history.find_stale_rows(prediction_log(spark, capture).read(), as_of)


def board_refresh_history(spark: SparkSession, capture: str) -> DataFrame:
    """Return each prediction displayed per vehicle and station, with the range of refreshes that showed it."""
    return board_history.build_refresh_history(prediction_log(spark, capture).read())


def board_notice(spark: SparkSession, capture: str) -> DataFrame:
    """Report whether the board showed each inferred arrival in time, with its lead time and display duration."""
    return board_history.compute_arrival_notice(prediction_log(spark, capture).read())


def station_next_arrivals(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the next three vehicles across all lines for each station's sign."""
    return table_views.build_station_signs(
        stored_arrivals(spark, capture).read(), as_of
    )


def vehicle_upcoming_stops(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return each vehicle's next station and subsequent stops."""
    return table_views.get_upcoming_stops(stored_arrivals(spark, capture).read(), as_of)


def recent_first(spark: SparkSession, capture: str) -> DataFrame:
    """Return all stored predictions in local time, ranked from newest to oldest."""
    return table_views.rank_by_recency(stored_arrivals(spark, capture).read())


def clock_change_audit(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the stored rows that the board and expiry sweep misclassify in the repeated hour when DST ends."""
    return table_views.audit_clock_changes(
        stored_arrivals(spark, capture).read(), as_of
    )
