"""Repair and replay quarantined messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.feed.admission import select_new_rows
from kerbside.feed.positions import log_order
from kerbside.feed.validation import decode, repaired
from kerbside.model import POSITION_COLUMNS, POSITION_SCHEMA, PREDICTION_SCHEMA
from kerbside.operators.picks import null_safe_anti_join
from kerbside.session import checkpoint_dataframe
from kerbside.sources.arrivals import find_conflicting_rows, rows_from_messages
from kerbside.sources.batch_log import Batch, BatchLog
from kerbside.sources.snapshots import SnapshotTable

_WRITER = "replay"


def open_replay_outcomes(spark: SparkSession, path: str) -> BatchLog:
    """Open the log of replay outcomes, which marks each message ``inserted``, ``duplicate`` or ``unrepairable``."""
    return BatchLog(
        spark,
        path,
        f"{POSITION_SCHEMA}, arrived_at timestamp_ntz, outcome string, {PREDICTION_SCHEMA}",
    )


def replay_rejects(
    quarantine: BatchLog, table: SnapshotTable, outcome_log: BatchLog
) -> None:
    """Truncate the text of messages that failed only length checks, and insert the non-duplicates in log order.

    The quarantine and existing table rows are not modified, and each message is processed once. Each batch logs its
    outcomes before inserting, and the table tracks the last committed batch, so a rerun completes an interrupted one.
    """

    def select_insertable(messages: DataFrame) -> DataFrame:
        return select_new_rows(
            messages, find_conflicting_rows(table, messages), log_order()
        )

    while True:
        batch = Batch(_WRITER, table.snapshot().batches.get(_WRITER, -1) + 1)
        pending_df = checkpoint_dataframe(
            null_safe_anti_join(
                quarantine.read(), outcome_log.read(), POSITION_COLUMNS
            ).dropDuplicates(POSITION_COLUMNS)
        )
        if pending_df.isEmpty() and not outcome_log.holds(batch):
            return
        repaired_df = checkpoint_dataframe(repaired(decode(pending_df)))
        outcomes_df = outcome_log.append(
            _with_outcomes(
                pending_df,
                repaired_df,
                checkpoint_dataframe(select_insertable(repaired_df)),
            ),
            batch,
        )
        table.append(
            rows_from_messages(
                select_insertable(outcomes_df.where("outcome = 'inserted'"))
            ),
            batch,
        )


def _with_outcomes(
    pending_df: DataFrame, repaired_df: DataFrame, insertable_df: DataFrame
) -> DataFrame:
    unrepairable_df = null_safe_anti_join(
        pending_df, repaired_df, POSITION_COLUMNS
    ).select(*POSITION_COLUMNS, "arrived_at")
    return (
        insertable_df.withColumn("outcome", lit("inserted"))
        .unionByName(
            null_safe_anti_join(
                repaired_df, insertable_df, POSITION_COLUMNS
            ).withColumn("outcome", lit("duplicate"))
        )
        .unionByName(
            unrepairable_df.withColumn("outcome", lit("unrepairable")),
            allowMissingColumns=True,
        )
    )
