"""Streaming job that loads the clean log into the arrivals table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from kerbside.feed.admission import select_new_rows
from kerbside.feed.positions import sort_by_log_order, log_order
from kerbside.feed.validation import (
    REJECTED_SCHEMA,
    get_valid_predictions,
    decode,
    get_rejected_messages,
)
from kerbside.operators.picks import null_safe_anti_join
from kerbside.session import cached
from kerbside.sources.arrivals import (
    MESSAGE,
    ROW_ID_COLUMNS,
    find_conflicting_rows,
    rows_from_messages,
)
from kerbside.sources.batch_log import Batch, BatchLog
from kerbside.sources.logs import MessageLog
from kerbside.sources.snapshots import SnapshotTable
from kerbside.streaming.run import StreamRun


def open_reject_log(spark: SparkSession, path: str) -> BatchLog:
    """Open the quarantine log for clean messages that fail validation for the arrivals table."""
    return BatchLog(spark, path, REJECTED_SCHEMA)


def store_batch(
    decoded_df: DataFrame, batch: Batch, table: SnapshotTable, quarantine: BatchLog
) -> None:
    """Store the first valid message per key in log order, and quarantine invalid messages.

    The table scan returns only rows that match the batch's keys, and new rows are appended. An incoming
    message that precedes the stored one replaces it, so the final table does not depend on the order in
    which the log's files or partitions are read.
    """
    with cached(decoded_df):
        quarantine.append(get_rejected_messages(decoded_df), batch)
        incoming_df = rows_from_messages(get_valid_predictions(decoded_df))
        order_by = log_order("source_id")
        existing_df = find_conflicting_rows(
            table, incoming_df, F.min(struct(*order_by)).alias("first_offer")
        )
        superseded_df = existing_df.where(
            (col("origin") == MESSAGE) & (col("first_offer") < struct(*order_by))
        )
        if days := table.days_of(superseded_df):
            inserts_df = select_new_rows(
                incoming_df,
                null_safe_anti_join(existing_df, superseded_df, ROW_ID_COLUMNS),
                order_by,
            )
            table.rewrite(
                lambda df: null_safe_anti_join(
                    df, superseded_df, ROW_ID_COLUMNS
                ).unionByName(inserts_df),
                days,
                batch,
            )
        else:
            table.append(select_new_rows(incoming_df, existing_df, order_by), batch)
    table.compact()


def start_storing(
    clean_log: MessageLog,
    table: SnapshotTable,
    quarantine: BatchLog,
    run: StreamRun,
    start: datetime | None = None,
) -> StreamingQuery:
    """Stream the clean log into ``table``. Run only one such job per table; sweeps and readers may run concurrently.

    Messages that arrived before ``start`` are skipped as backlog. The first run with a checkpoint fixes ``start``.
    """

    def process_batch(messages: DataFrame, batch: Batch) -> None:
        store_batch(decode(sort_by_log_order(messages)), batch, table, quarantine)

    return run.for_each_batch(
        clean_log.messages(run.first_start(table.spark, start)), process_batch
    )
