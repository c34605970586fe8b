"""Atomic maintenance jobs for the arrivals table: TTL sweep, archive and upsert."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_last

from kerbside.feed.admission import deduplicate_by_key
from kerbside.feed.expiry import is_expired, drop_expired
from kerbside.feed.positions import log_order
from kerbside.feed.validation import (
    get_valid_predictions,
    decode,
    get_rejected_messages,
)
from kerbside.model import LOCAL_ZONE, POSITION_COLUMNS
from kerbside.operators.picks import null_safe_anti_join
from kerbside.session import cached
from kerbside.sources.arrivals import (
    ARRIVALS_LAYOUT,
    ROW_ID_COLUMNS,
    STORED,
    rows_from_messages,
)
from kerbside.sources.batch_log import Batch, BatchLog
from kerbside.sources.snapshots import SnapshotTable

_ARCHIVE_SCHEMA = f"{ARRIVALS_LAYOUT.schema}, expiry_date date"


def _find_expired_partitions(
    table: SnapshotTable, as_of: datetime, clock: str
) -> set[str]:
    return table.days_of(table.read().where(is_expired(as_of, clock)))


def sweep(table: SnapshotTable, as_of: datetime, clock: str = LOCAL_ZONE) -> None:
    """Delete the rows that are expired at ``as_of``, rewriting only the affected date partitions."""
    if partitions := _find_expired_partitions(table, as_of, clock):
        table.rewrite(lambda df: drop_expired(df, as_of, clock), partitions)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived rows with their ``expiry_date``. The result is empty if nothing has been archived yet."""
    return BatchLog(spark, path, _ARCHIVE_SCHEMA).read()


def archive_expired(
    table: SnapshotTable, archive_path: str, as_of: datetime, clock: str = LOCAL_ZONE
) -> None:
    """Append expired rows to ``archive_path``, partitioned by UTC expiry date, then delete them from the table.

    Each date is written atomically. Rows already archived by an interrupted run are
    matched by row ID and skipped.
    """
    archive_log = BatchLog(table.spark, archive_path, _ARCHIVE_SCHEMA)

    def archive_and_drop(df: DataFrame) -> DataFrame:
        expired_df = df.where(is_expired(as_of, clock)).withColumn(
            "expiry_date", col("timetolive").cast("date")
        )
        expiry_dates = [
            row.expiry_date
            for row in expired_df.select("expiry_date").distinct().collect()
        ]
        archived_df = archive_log.read().where(col("expiry_date").isin(expiry_dates))
        archive_log.append_by(
            "expiry_date",
            null_safe_anti_join(expired_df, archived_df, ROW_ID_COLUMNS),
            Batch.unique("sweep"),
        )
        return drop_expired(df, as_of, clock)

    if partitions := _find_expired_partitions(table, as_of, clock):
        table.rewrite(archive_and_drop, partitions)


def get_latest_per_key(df: DataFrame) -> DataFrame:
    """Return the most recently fetched row per unique key. Ties prefer imported rows, then the earliest in log order."""
    sort_keys = [
        desc_nulls_last("timestamp_fetch"),
        col("origin") != STORED,
        *log_order("source_id"),
    ]
    return deduplicate_by_key(df, ROW_ID_COLUMNS, sort_keys)


def upsert_latest(
    messages: DataFrame, table: SnapshotTable, quarantine: BatchLog
) -> None:
    """Upsert clean messages into the table, keeping the latest prediction per key and quarantining invalid messages.

    The upsert is idempotent, and batches may be applied in any order. Only the affected date partitions are rewritten.
    """
    with cached(decode(messages)) as decoded_df:
        newly_rejected_df = null_safe_anti_join(
            get_rejected_messages(decoded_df), quarantine.read(), POSITION_COLUMNS
        )
        quarantine.append(newly_rejected_df, Batch.unique("merge"))
        incoming_df = rows_from_messages(get_valid_predictions(decoded_df))
        table.rewrite(
            lambda existing_df: get_latest_per_key(
                existing_df.unionByName(incoming_df)
            ),
            table.days_of(incoming_df),
        )
