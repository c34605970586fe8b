"""The end-to-end pipeline as one job: clean, validate and store raw messages, then delete expired rows."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from kerbside.feed.admission import select_incremental_inserts
from kerbside.feed.board import TRACKED_BOARD, BoardRules, build_live_board
from kerbside.feed.cleaning import UNUSABLE_SCHEMA, clean_with_errors
from kerbside.feed.expiry import is_swept_by
from kerbside.feed.positions import sort_by_log_order
from kerbside.feed.validation import enforce_text_limits, has_overlong_text
from kerbside.functions.clock import EPOCH, as_utc, time_literal
from kerbside.model import (
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    PREDICTION_SCHEMA,
    SWEEP_INTERVAL_SECONDS,
)
from kerbside.session import cached
from kerbside.sources.arrivals import (
    INSERTION_ORDER,
    open_arrivals_table,
    find_conflicting_rows,
    rows_from_messages,
)
from kerbside.sources.batch_log import Batch, BatchLog
from kerbside.sources.logs import MESSAGE_SCHEMA, MessageLog
from kerbside.streaming.run import BatchSpan, StreamRun

OVERLONG_SCHEMA = f"{POSITION_SCHEMA}, arrived_at timestamp_ntz, {PREDICTION_SCHEMA}"

# Writer ID under which the table stores the high-water mark of processed deferred messages, in epoch microseconds.
_DEFERRED = "deferred"
_MICROSECOND = timedelta(microseconds=1)


class FeedToBoard:
    """Maintains an arrivals table and two quarantine logs under ``folder`` from a raw message log.

    Expiry sweeps use message arrival times rather than the wall clock, so replaying a log produces the same
    table as consuming it live. The job fails if a batch contains a message that arrived before one in an
    earlier batch, unless ``allow_disorder`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_log: MessageLog,
        folder: str,
        *,
        allow_disorder: bool = False,
    ):
        self.table = open_arrivals_table(spark, f"{folder}/arrivals")
        self.unusable_messages = BatchLog(
            spark, f"{folder}/unusable-messages", UNUSABLE_SCHEMA
        )
        self.overlong_rows = BatchLog(spark, f"{folder}/overlong-rows", OVERLONG_SCHEMA)
        self._deferred = BatchLog(spark, f"{folder}/deferred-messages", MESSAGE_SCHEMA)
        self._raw_log = raw_log
        self._run = StreamRun(f"{folder}/checkpoint", allow_disorder=allow_disorder)

    def start(self, every_seconds: int | None = None) -> StreamingQuery:
        """Start a streaming query that consumes the log until stopped."""
        return self._follow(
            replace(self._run, every_seconds=every_seconds), until=datetime.max
        )

    def board_at(self, as_of: datetime, rules: BoardRules = TRACKED_BOARD) -> DataFrame:
        """Process the log up to and including ``as_of`` and build the board from the table.

        Later messages are deferred until the first call that covers their arrival time. Expiry sweeps after the
        last message filter rows out without deleting them, since the log may still deliver messages that
        predate those sweeps.
        """
        as_of = as_utc(as_of)
        self._follow(replace(self._run, drain=True), until=as_of).awaitTermination()
        return build_live_board(
            self.table.read().where(~is_swept_by(as_of)), as_of, INSERTION_ORDER, rules
        )

    def _follow(self, run: StreamRun, until: datetime) -> StreamingQuery:
        self._take_deferred(until)

        def process_or_defer(
            messages: DataFrame, batch: Batch, span: BatchSpan | None
        ) -> None:
            if span and span.last[0] > until:
                is_after_cutoff = col("arrived_at") > time_literal(until)
                self._deferred.append(messages.where(is_after_cutoff), batch)
                messages = messages.where(~is_after_cutoff)
                span = _get_arrival_span(messages)
            if span:
                self._take(messages, batch, span)

        # One row group can decompress to gigabytes of JSON, so only the parsed rows are cached, after a shuffle.
        order_columns = ["arrived_at", *POSITION_COLUMNS]
        return run.for_each_batch_in_order(
            self._raw_log.messages(), order_columns, process_or_defer, cache=False
        )

    def _take(self, messages: DataFrame, batch: Batch, span: BatchSpan) -> None:
        """Parse the messages once, quarantine invalid records and update the table to the latest arrival time."""
        with cached(clean_with_errors(sort_by_log_order(messages))) as parsed_rows:
            predictions = parsed_rows.where(col("reason").isNull())
            self.unusable_messages.append(
                parsed_rows.where(col("reason").isNotNull()), batch
            )
            self.overlong_rows.append(predictions.where(has_overlong_text()), batch)
            self._admit_and_sweep(
                rows_from_messages(enforce_text_limits(predictions)), batch, span
            )
        self.table.compact()

    def _admit_and_sweep(
        self, candidates: DataFrame, batch: Batch, span: BatchSpan
    ) -> None:
        """Resolve key conflicts and append the accepted rows. Existing rows are only rewritten if a sweep is due."""
        now = span.last[0]
        position_columns = INSERTION_ORDER[1:]
        is_swept = is_swept_by(now)
        inserts = select_incremental_inserts(
            candidates,
            find_conflicting_rows(self.table, candidates),
            position_columns,
            now - span.first[0],
        ).where(~is_swept)
        is_sweep_due = not span.before or _count_sweeps_until(
            span.before[0]
        ) < _count_sweeps_until(now)
        days_to_rewrite = (
            self.table.days_of(self.table.read().where(is_swept))
            if is_sweep_due
            else ()
        )
        self.table.rewrite(
            lambda existing: existing.where(~is_swept).unionByName(
                inserts, allowMissingColumns=True
            ),
            days_to_rewrite,
            batch,
        )

    def _take_deferred(self, until: datetime) -> None:
        """Process the pending deferred messages that arrived at or before ``until``."""
        pending = self._deferred.read().where(col("arrived_at") <= time_literal(until))
        if not pending.inputFiles():
            return
        if (
            high_water_mark := self.table.snapshot().batches.get(_DEFERRED)
        ) is not None:
            pending = pending.where(
                col("arrived_at") > time_literal(EPOCH + high_water_mark * _MICROSECOND)
            )
        if span := _get_arrival_span(pending):
            self._take(
                pending, Batch(_DEFERRED, (span.last[0] - EPOCH) // _MICROSECOND), span
            )


def _get_arrival_span(messages: DataFrame) -> BatchSpan | None:
    first_arrival, last_arrival = messages.agg(
        F.min("arrived_at"), F.max("arrived_at")
    ).first()
    return first_arrival and BatchSpan(None, [first_arrival], [last_arrival])


def _count_sweeps_until(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(seconds=SWEEP_INTERVAL_SECONDS)
