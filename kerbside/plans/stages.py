"""Individual pipeline stages, for inspecting the output of each rule before the next is applied."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from kerbside.feed import admission, board, cleaning, expiry, validation
from kerbside.functions.json_text import decode_utf8
from kerbside.model import LOCAL_ZONE, PREDICTION_COLUMNS, TIME_COLUMNS, TRACKED_LINES
from kerbside.plans.boards import live_board
from kerbside.plans.moments import SNAPSHOT_AT
from kerbside.sources.capture import (
    clean_messages,
    prediction_log,
    raw_messages,
    stored_arrivals,
)

ELEMENT = ("msg_offset", "element_index")


def payload_parse(spark: SparkSession, capture: str) -> DataFrame:
    """Count the predictions in each raw message."""
    prediction_count = coalesce(array_size(cleaning.parse_payload()), lit(0))
    return (
        raw_messages(spark, capture)
        .read_for_parsing()
        .select("msg_offset", prediction_count.alias("predictions"))
    )


def payload_explode(spark: SparkSession, capture: str) -> DataFrame:
    """Explode the raw log into predictions, leaving timestamps as strings and time to station in seconds."""
    return cleaning.explode_payloads(
        raw_messages(spark, capture).read_for_parsing(), keep=["msg_offset"]
    )


def clean_times(spark: SparkSession, capture: str) -> DataFrame:
    """Parse the three timestamps of each raw prediction into UTC."""
    return cleaning.parse_times(payload_explode(spark, capture)).select(
        *ELEMENT, *TIME_COLUMNS
    )


def minutes_to_station(spark: SparkSession, capture: str) -> DataFrame:
    """Return each raw prediction's time to station in seconds and in whole minutes."""
    predictions_df = payload_explode(spark, capture).withColumn(
        "seconds_to_station", col("timetostation")
    )
    return cleaning.to_whole_minutes(predictions_df).select(
        *ELEMENT, "seconds_to_station", "timetostation"
    )


def clean_encode(spark: SparkSession, capture: str) -> DataFrame:
    """Clean each raw prediction and serialise it as a JSON message."""
    messages_df = cleaning.to_clean_messages(
        cleaning.clean(raw_messages(spark, capture).read_for_parsing())
    )
    return messages_df.select(*ELEMENT, decode_utf8("payload").alias("payload_text"))


def clean_decode(spark: SparkSession, capture: str) -> DataFrame:
    """Decode clean messages into typed predictions, keeping those that are valid for the arrivals table."""
    decoded_df = validation.decode(clean_messages(spark, capture).read_for_parsing())
    return validation.get_valid_predictions(decoded_df).select(
        "msg_offset", *PREDICTION_COLUMNS
    )


def length_quarantine(spark: SparkSession, capture: str) -> DataFrame:
    """Return the history rows with a string that exceeds the arrivals table's length limits."""
    return prediction_log(spark, capture).read().where(validation.has_overlong_text())


def admit_with_readmission(spark: SparkSession, capture: str) -> DataFrame:
    """Compute, in one batch, the full history rows inserted into a table with periodic expiry sweeps."""
    return admission.select_inserts_with_expiry(
        prediction_log(spark, capture).read(), ["log_id"]
    )


def local_times(spark: SparkSession, capture: str) -> DataFrame:
    """Convert the three timestamps of each stored row to local time."""
    return board.convert_to_local_time(stored_arrivals(spark, capture).read()).select(
        "row_id", *TIME_COLUMNS
    )


def direction_label(spark: SparkSession, capture: str) -> DataFrame:
    """Return the direction that the board would show for each stored row."""
    return board.with_direction_placeholder(
        stored_arrivals(spark, capture).read()
    ).select("row_id", "towards")


def line_filter(
    spark: SparkSession, capture: str, lines: Sequence[str] = TRACKED_LINES
) -> DataFrame:
    """Filter the stored rows to ``lines``, which defaults to the tracked lines."""
    return stored_arrivals(spark, capture).read().where(board.is_on_lines(lines))


def arriving_soon(spark: SparkSession, capture: str) -> DataFrame:
    """Return the stored rows with a time to station under five minutes."""
    return stored_arrivals(spark, capture).read().where(board.is_due())


def not_expired(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the stored rows whose time to live is after ``as_of``."""
    return stored_arrivals(spark, capture).read().where(expiry.is_live(as_of))


def expired_rows(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the stored rows that an expiry sweep at ``as_of`` would delete."""
    return stored_arrivals(spark, capture).read().where(expiry.is_expired(as_of))


def latest_per_stop(spark: SparkSession, capture: str) -> DataFrame:
    """Return the latest stored row per line, vehicle and station, before any board rules are applied."""
    return board.get_latest_per_approach(
        stored_arrivals(spark, capture).read(), ["row_id"], LOCAL_ZONE
    )


def live_board_display(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Return the live board with display labels as column names, in display order."""
    return board.format_for_display(live_board(spark, capture, as_of))
