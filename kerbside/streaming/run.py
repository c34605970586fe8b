"""Run configuration for streaming jobs, and the state they persist alongside Spark's checkpoint."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from kerbside.session import cached
from kerbside.sources.batch_log import Batch
from kerbside.sources.files import Folder

logger = logging.getLogger(__name__)

_START_FILE = "start-position"


class BatchSpan(NamedTuple):
    """The ``first`` and ``last`` positions in a batch, and the high-water mark ``before`` it, if any."""

    before: list | None
    first: list
    last: list


class OutOfOrderError(RuntimeError):
    """Raised when an order-dependent job receives a row that belongs in an earlier batch."""


class BatchStateStore:
    """Persists a small state value from one batch to the next. A retried batch reads the same value."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._own: list[str] = []

    def before(self, batch: Batch) -> Any:
        """Return the state saved by the previous batch, or None for the first batch."""
        name = f"{batch.number - 1}.json"
        if not self._folder.exists(name):
            return None
        return json.loads(
            self._folder.read_text(name),
            object_hook=lambda obj: datetime.fromisoformat(obj["time"]),
        )

    def leave(self, batch: Batch, value: Any) -> None:
        """Save ``value`` for the next batch. It may be None, a number, a datetime, or a list of these."""
        name = f"{batch.number}.json"
        text = json.dumps(value, default=lambda dt: {"time": dt.isoformat()})
        if self._folder.write_once(name, text):
            self._own.append(name)
        if len(self._own) > 2:
            self._folder.remove(self._own.pop(0))


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    The job runs until stopped, with a trigger interval of ``every_seconds``. With ``drain`` it processes the
    available data and stops; the next run with the same checkpoint resumes from there. With ``allow_disorder``
    an order-dependent job only logs a warning for late rows and processes them as they arrive.
    """

    checkpoint: str
    every_seconds: int | None = None
    drain: bool = False
    allow_disorder: bool = False

    @classmethod
    def draining(cls, folder: str) -> "StreamRun":
        """Create a run that stops after processing the available data, with its checkpoint under ``folder``."""
        return cls(f"{folder}/checkpoint", drain=True)

    def trigger(self, usual_seconds: int = 0) -> dict[str, bool | str]:
        """Return the arguments for Spark's trigger, using ``usual_seconds`` as the default interval."""
        if self.drain:
            return {"availableNow": True}
        return {
            "processingTime": f"{usual_seconds if self.every_seconds is None else self.every_seconds} seconds"
        }

    def first_start(
        self, spark: SparkSession, start: datetime | None
    ) -> datetime | None:
        """Return the ``start`` persisted by the first run with this checkpoint, so that a restart skips no data."""
        checkpoint = Folder(spark, self.checkpoint)
        checkpoint.write_once(_START_FILE, start.isoformat() if start else "")
        saved_start = checkpoint.read_text(_START_FILE)
        return datetime.fromisoformat(saved_start) if saved_start else None

    def for_each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, Batch], None],
        output_mode: str = "append",
        usual_seconds: int = 0,
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` on each micro-batch, replaying any that fails before Spark commits it.

        Each batch carries the query ID that Spark stores in the checkpoint, so a job restarted with a new
        checkpoint is not mistaken for a retry of batch 0.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            start_time = time.monotonic()
            batch_fn(
                batch_df,
                Batch(
                    batch_df.sparkSession.sparkContext.getLocalProperty(
                        "sql.streaming.queryId"
                    ),
                    batch_id,
                ),
            )
            logger.info(
                "Batch %d of %s took %.1f s",
                batch_id,
                self.checkpoint,
                time.monotonic() - start_time,
            )

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**self.trigger(usual_seconds))
            .start()
        )

    def for_each_batch_in_order(
        self,
        stream: DataFrame,
        order_by: Sequence[Column | str],
        batch_fn: Callable[[DataFrame, Batch, BatchSpan | None], None],
        usual_seconds: int = 0,
        *,
        cache: bool = True,
    ) -> StreamingQuery:
        """Like :meth:`for_each_batch`, but require batches to arrive ordered by ``order_by``.

        ``batch_fn`` receives the cached batch and its span, or None for the span of an empty batch. An out-of-order
        batch fails the job before anything is written, so that batch boundaries cannot change the result.

        Rows are cached as scanned, with at least one whole row group per block. Disable ``cache`` for rows that
        decompress to many times their stored size, such as raw messages; each action then rereads the source.
        """
        high_water_store = BatchStateStore(
            stream.sparkSession, f"{self.checkpoint}/reached"
        )
        position = struct(*order_by)

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            with cached(batch_df) if cache else nullcontext():
                high_water_mark, (first, last) = (
                    high_water_store.before(batch),
                    batch_df.agg(F.min(position), F.max(position)).first(),
                )
                if (
                    high_water_mark
                    and first
                    and _nulls_first_sort_key(first)
                    < _nulls_first_sort_key(high_water_mark)
                ):
                    self._report_disorder(
                        f"Batch {batch.number} goes back from {high_water_mark} to {list(first)}."
                    )
                batch_fn(
                    batch_df,
                    batch,
                    first and BatchSpan(high_water_mark, list(first), list(last)),
                )
            high_water_store.leave(
                batch,
                max(
                    filter(None, (high_water_mark, last)),
                    key=_nulls_first_sort_key,
                    default=None,
                ),
            )

        return self.for_each_batch(stream, process_batch, usual_seconds=usual_seconds)

    def _report_disorder(self, message: str) -> None:
        if not self.allow_disorder:
            raise OutOfOrderError(
                f"{message} Start afresh with files in order or larger batches, or allow disorder."
            )
        logger.warning("%s Its rows are taken as they come.", message)


def _nulls_first_sort_key(position: Sequence) -> list[tuple]:
    """Return a Python sort key for ``position`` that matches Spark's nulls-first ordering."""
    return [() if value is None else (value,) for value in position]
