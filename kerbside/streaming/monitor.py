"""The common shape of the jobs that follow the stream of cleaned predictions."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbside.sources.batch_log import Batch
from kerbside.streaming.run import BatchSpan, StreamRun


class Monitor(ABC):
    """Keeps a written result up to date from a stream of predictions with ``log_id`` and ``arrived_at``.

    A monitor is built from a session and the folder for its result. It writes its output before the
    state that the next batch reads, and each write is skipped if its batch was written before, so a
    batch that failed at any point can simply be run again.
    """

    @abstractmethod
    def start(self, predictions: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start following ``predictions``."""

    @abstractmethod
    def prepare(self, predictions: DataFrame) -> DataFrame:
        """The part that runs in the streaming plan, where filters and column choices reach the source."""

    @abstractmethod
    def read(self) -> DataFrame:
        """The result as written so far."""


class UnorderedMonitor(Monitor):
    """A monitor whose result is the same in whatever order the rows come."""

    output_mode = "append"

    def start(self, predictions: DataFrame, run: StreamRun) -> StreamingQuery:
        return run.for_each_batch(
            self.prepare(predictions), self.take, self.output_mode
        )

    @abstractmethod
    def take(self, rows: DataFrame, batch: Batch) -> None:
        """Work one micro-batch of the prepared stream into the result."""


class OrderedMonitor(Monitor):
    """A monitor that needs each micro-batch to follow the one before in ``ORDER``, and stops if one does not."""

    ORDER: tuple[str, ...]

    def start(self, predictions: DataFrame, run: StreamRun) -> StreamingQuery:
        def take_if_any(rows: DataFrame, batch: Batch, span: BatchSpan | None) -> None:
            if span:
                self.take(rows, batch, span)

        return run.for_each_batch_in_order(
            self.prepare(predictions), self.ORDER, take_if_any
        )

    @abstractmethod
    def take(self, rows: DataFrame, batch: Batch, span: BatchSpan) -> None:
        """Work one micro-batch of the prepared stream, which lies in ``span``, into the result."""
