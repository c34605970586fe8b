"""Loading, expiry and auditing of the arrivals table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from kerbside.analytics import store_audit
from kerbside.feed import admission, validation
from kerbside.jobs import maintenance, recovery
from kerbside.model import PREDICTION_COLUMNS
from kerbside.plans.moments import SNAPSHOT_AT
from kerbside.session import new_scratch_path
from kerbside.sources.arrivals import open_arrivals_table, rows_from_stored, seed
from kerbside.sources.batch_log import BatchLog
from kerbside.sources.capture import clean_messages, prediction_log, stored_arrivals
from kerbside.sources.snapshots import SnapshotTable
from kerbside.streaming.run import StreamRun
from kerbside.streaming.store import open_reject_log, start_storing


def _copy_arrivals_table(spark: SparkSession, capture: str) -> SnapshotTable:
    table = open_arrivals_table(spark, new_scratch_path(spark, "arrivals"))
    seed(table, rows_from_stored(stored_arrivals(spark, capture).read()))
    return table


def _run_store_job(
    spark: SparkSession, capture: str, start: datetime | None = None
) -> tuple[SnapshotTable, BatchLog]:
    """Run the store job over the clean log and return the updated copy of the arrivals table and the reject log."""
    table = _copy_arrivals_table(spark, capture)
    scratch_dir = new_scratch_path(spark, "store")
    reject_log = open_reject_log(spark, f"{scratch_dir}/rejects")
    run = StreamRun.draining(scratch_dir)
    start_storing(
        clean_messages(spark, capture), table, reject_log, run, start
    ).awaitTermination()
    return table, reject_log


def store_stream(
    spark: SparkSession, capture: str, start: datetime | None = None
) -> DataFrame:
    """Stream the clean log into a copy of the arrivals table, keeping the first write per key."""
    table, _ = _run_store_job(spark, capture, start)
    return table.read().select("origin", "source_id", *PREDICTION_COLUMNS)


def store_from_latest(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Run the store job from the clean log's latest offset at ``as_of``, skipping the backlog."""
    return store_stream(spark, capture, start=as_of)


def replay_rejects(spark: SparkSession, capture: str) -> DataFrame:
    """Store the clean log, then repair and replay the quarantined messages and return the outcome of each."""
    table, reject_log = _run_store_job(spark, capture)
    outcomes = recovery.open_replay_outcomes(spark, new_scratch_path(spark, "outcomes"))
    recovery.replay_rejects(reject_log, table, outcomes)
    return outcomes.read().select("msg_offset", "outcome", *PREDICTION_COLUMNS)


def store_rejects(spark: SparkSession, capture: str) -> DataFrame:
    """Return one row for each clean message field that fails validation for the arrivals table."""
    return validation.decode(clean_messages(spark, capture).read_for_parsing()).select(
        "msg_offset", inline("faults")
    )


def upsert_freshest(spark: SparkSession, capture: str) -> DataFrame:
    """Upsert the clean log into a copy of the arrivals table, keeping the latest prediction per key."""
    scratch_dir = new_scratch_path(spark, "merge")
    table = open_arrivals_table(spark, f"{scratch_dir}/arrivals")
    seed(
        table,
        maintenance.get_latest_per_key(
            rows_from_stored(stored_arrivals(spark, capture).read())
        ),
    )
    messages_df = clean_messages(spark, capture).read_for_parsing()
    maintenance.upsert_latest(
        messages_df, table, open_reject_log(spark, f"{scratch_dir}/rejects")
    )
    return table.read().select("origin", "source_id", *PREDICTION_COLUMNS)


def expiry_sweep(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Delete expired rows from a copy of the arrivals table and return the remaining rows."""
    table = _copy_arrivals_table(spark, capture)
    maintenance.sweep(table, as_of)
    return table.read().select(col("source_id").alias("row_id"), *PREDICTION_COLUMNS)


def archive_expired(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Move expired rows from a copy of the arrivals table to a date-partitioned archive and return them."""
    archive_path = new_scratch_path(spark, "archive")
    maintenance.archive_expired(
        _copy_arrivals_table(spark, capture), archive_path, as_of
    )
    archived_df = maintenance.read_archive(spark, archive_path)
    return archived_df.select(
        col("source_id").alias("row_id"), "expiry_date", *PREDICTION_COLUMNS
    )


def admit_first(spark: SparkSession, capture: str) -> DataFrame:
    """Deduplicate the prediction history, keeping the first write per unique key."""
    return admission.keep_first_writes(
        prediction_log(spark, capture).read(), ["log_id"]
    )


def reconcile_store(
    spark: SparkSession, capture: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Reconcile the arrivals table against the clean log to find missing predictions."""
    messages_df = clean_messages(spark, capture).read_for_parsing()
    return store_audit.reconcile(
        messages_df, stored_arrivals(spark, capture).read(), as_of
    )


def ignored_updates(spark: SparkSession, capture: str) -> DataFrame:
    """Summarise, per line, the updates dropped by first-write-wins deduplication."""
    return store_audit.ignored_updates(prediction_log(spark, capture).read())


def table_size_per_sweep(spark: SparkSession, capture: str) -> DataFrame:
    """Count the inserted, deleted and remaining rows at each expiry sweep."""
    return store_audit.compute_table_size_per_sweep(
        prediction_log(spark, capture).read()
    )
