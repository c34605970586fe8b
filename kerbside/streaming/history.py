"""Streaming job that appends predictions from the clean log to the prediction history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from kerbside.feed.positions import log_order
from kerbside.feed.validation import get_valid_predictions, decode
from kerbside.model import POLL_INTERVAL_SECONDS
from kerbside.operators.ordered import OrderedGroups, sum_before
from kerbside.sources.batch_log import Batch, BatchLog
from kerbside.sources.capture import HISTORY_SCHEMA
from kerbside.sources.logs import MessageLog
from kerbside.streaming.run import BatchStateStore, BatchSpan, StreamRun


def open_history_log(spark: SparkSession, path: str) -> BatchLog:
    """Open the prediction history log at ``path``."""
    return BatchLog(spark, path, HISTORY_SCHEMA)


def start_recording(
    clean_log: MessageLog, history: BatchLog, run: StreamRun
) -> StreamingQuery:
    """Append valid, typed predictions from the clean log to ``history`` every 30 seconds, keeping duplicates.

    ``log_id`` is sequential from 0 in log order, provided the history is always written with the same checkpoint.
    """
    messages = clean_log.messages()
    next_id_store = BatchStateStore(messages.sparkSession, f"{run.checkpoint}/next-id")

    def process_batch(
        predictions: DataFrame, batch: Batch, _: BatchSpan | None
    ) -> None:
        first_id = next_id_store.before(batch) or 0
        positioned_df = predictions.withColumn("position", struct(*log_order()))
        numbered_df = (
            OrderedGroups.of(positioned_df, [], ["position"])
            .scan(rows_before=sum_before(lit(1)))
            .rows
        )
        history.append(
            numbered_df.withColumn("log_id", first_id + col("rows_before")).orderBy(
                "log_id"
            ),
            batch,
        )
        next_id_store.leave(batch, first_id + predictions.count())

    return run.for_each_batch_in_order(
        get_valid_predictions(decode(messages)),
        log_order(),
        process_batch,
        usual_seconds=POLL_INTERVAL_SECONDS,
    )
