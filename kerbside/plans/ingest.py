"""Ingestion queries, from poll responses to the clean log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from kerbside.feed import cleaning
from kerbside.functions.json_text import decode_utf8
from kerbside.jobs.backfill import Backfill
from kerbside.model import PREDICTION_COLUMNS
from kerbside.plans.moments import NOON
from kerbside.session import new_scratch_path
from kerbside.sources.arrivals import open_arrivals_table
from kerbside.sources.capture import clean_messages, poll_responses, raw_messages
from kerbside.sources.logs import MESSAGE_SCHEMA, ParquetLog
from kerbside.streaming.history import open_history_log, start_recording
from kerbside.streaming.ingest import (
    PUBLISHED_SCHEMA,
    start_cleaning,
    start_publishing,
    start_quarantining,
    start_routing,
)
from kerbside.streaming.run import StreamRun
from kerbside.streaming.store import open_reject_log, start_storing


def publish_polls(spark: SparkSession, capture: str) -> DataFrame:
    """Publish the poll responses of all lines to one raw log, with JSON null for each failed fetch."""
    scratch_dir = new_scratch_path(spark, "publish")
    response_log = poll_responses(spark, capture)
    raw_log = ParquetLog(spark, f"{scratch_dir}/raw", PUBLISHED_SCHEMA)
    start_publishing(
        response_log.stream(), raw_log, StreamRun.draining(scratch_dir)
    ).awaitTermination()
    return raw_log.read().select(
        col("msg_offset").alias("poll_id"),
        "linename",
        "requested_at",
        "failed",
        "element_count",
        decode_utf8("payload").alias("payload"),
    )


def clean_stream(
    spark: SparkSession, capture: str, start: datetime | None = None
) -> DataFrame:
    """Clean the raw log into one JSON message per prediction and return the decoded output."""
    scratch_dir = new_scratch_path(spark, "clean")
    clean_log = ParquetLog(spark, f"{scratch_dir}/clean")
    start_cleaning(
        spark,
        raw_messages(spark, capture),
        clean_log,
        StreamRun.draining(scratch_dir),
        start,
    ).awaitTermination()
    return cleaning.from_clean_messages(clean_log.read()).select(
        "msg_offset", "element_index", *PREDICTION_COLUMNS
    )


def clean_from_latest(
    spark: SparkSession, capture: str, as_of: datetime = NOON
) -> DataFrame:
    """Clean the raw log starting from its latest offset at ``as_of``, skipping the backlog."""
    return clean_stream(spark, capture, start=as_of)


def stream_route_by_line(spark: SparkSession, capture: str) -> DataFrame:
    """Fan the clean log out into one log per tracked line."""
    scratch_dir = new_scratch_path(spark, "route")
    line_logs = ParquetLog(
        spark, f"{scratch_dir}/lines", f"{MESSAGE_SCHEMA}, topic string"
    )
    start_routing(
        clean_messages(spark, capture), line_logs, StreamRun.draining(scratch_dir)
    ).awaitTermination()
    return line_logs.read().select(
        "msg_offset", "topic", decode_utf8("payload").alias("payload_text")
    )


def record_history(spark: SparkSession, capture: str) -> DataFrame:
    """Convert the clean log into the typed, sequentially numbered history used by monitors and analytics."""
    scratch_dir = new_scratch_path(spark, "record")
    history_log = open_history_log(spark, f"{scratch_dir}/history")
    start_recording(
        clean_messages(spark, capture), history_log, StreamRun.draining(scratch_dir)
    ).awaitTermination()
    return history_log.read()


def peek_payload(
    spark: SparkSession, capture: str, as_of: datetime = NOON
) -> DataFrame:
    """Return the first raw message received at or after ``as_of``, unparsed."""
    return cleaning.peek(raw_messages(spark, capture).read(), as_of)


def payload_quarantine(spark: SparkSession, capture: str) -> DataFrame:
    """Quarantine raw messages that yield no predictions, recording the reason for each."""
    scratch_dir = new_scratch_path(spark, "quarantine")
    quarantine_log = ParquetLog(
        spark, f"{scratch_dir}/unusable", cleaning.UNUSABLE_SCHEMA
    )
    start_quarantining(
        raw_messages(spark, capture), quarantine_log, StreamRun.draining(scratch_dir)
    ).awaitTermination()
    return quarantine_log.read().select(
        "msg_offset", "arrived_at", "reason", length("payload").alias("payload_bytes")
    )


def backfill_from_responses(spark: SparkSession, capture: str) -> DataFrame:
    """Backfill stored predictions from the landed responses, partitioned by poll date."""
    backfill = Backfill(spark, new_scratch_path(spark, "backfill"))
    backfill.run(poll_responses(spark, capture).read_for_parsing())
    return backfill.read()


def polls_to_store(spark: SparkSession, capture: str) -> DataFrame:
    """Run publish, clean and store as three separate jobs, each consuming its upstream log."""
    scratch_dir = new_scratch_path(spark, "chain")
    raw_log = ParquetLog(spark, f"{scratch_dir}/raw-log")
    clean_log = ParquetLog(spark, f"{scratch_dir}/clean-log")
    table = open_arrivals_table(spark, f"{scratch_dir}/arrivals")
    reject_log = open_reject_log(spark, f"{scratch_dir}/rejects")
    responses_df = poll_responses(spark, capture).stream()
    start_publishing(
        responses_df, raw_log, StreamRun.draining(f"{scratch_dir}/publish")
    ).awaitTermination()
    start_cleaning(
        spark, raw_log, clean_log, StreamRun.draining(f"{scratch_dir}/clean")
    ).awaitTermination()
    start_storing(
        clean_log, table, reject_log, StreamRun.draining(f"{scratch_dir}/store")
    ).awaitTermination()
    return table.read().select(
        col("source_id").alias("poll_id"), "element_index", *PREDICTION_COLUMNS
    )
