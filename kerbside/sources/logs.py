"""Message logs that act as queues between streaming jobs, backed by Parquet files or a Kafka topic.

A message has a ``payload``, an ``arrived_at`` timestamp and a position ordered by :mod:`kerbside.feed.positions`.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, unix_micros

from kerbside.functions.clock import EPOCH, as_utc, from_epoch_micros, time_literal
from kerbside.model import POSITION_SCHEMA
from kerbside.sources.batch_log import Batch, BatchLog
from kerbside.sources.files import Folder
from kerbside.sources.parquet import ParquetSource

MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, arrived_at timestamp_ntz, payload binary"


class MessageLog(Protocol):
    """The log interface used by the streaming jobs."""

    def read(self) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""

    def messages(self, start: datetime | None = None) -> DataFrame:
        """Stream the messages that arrived at or after ``start``, or all messages by default."""

    def append(self, messages: DataFrame, batch: Batch) -> None:
        """Append a batch of messages already in log order. A ``topic`` column routes each to the log of that name."""


@dataclass(frozen=True)
class ParquetLog(ParquetSource):
    """A Parquet-backed message log. Appends are exactly-once and preserve any extra message columns."""

    schema: str = MESSAGE_SCHEMA

    def messages(self, start: datetime | None = None) -> DataFrame:
        stream = self.stream()
        return (
            stream.where(col("arrived_at") >= time_literal(start)) if start else stream
        )

    def append(self, messages: DataFrame, batch: Batch) -> None:
        batch_log = BatchLog(self.spark, self.path, messages.schema.toDDL())
        if "topic" in messages.columns:
            batch_log.append_by("topic", messages, batch)
        else:
            batch_log.append(messages, batch)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic of unkeyed messages. Appends are at-least-once.

    Requires Spark's Kafka connector. Any extra ``options`` are passed through to it.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def read_options(self, start: datetime | None = None) -> dict[str, str]:
        """Return the connector options for reading from ``start``, or from the earliest offset by default."""
        options = {**self.write_options(), "subscribe": self.topic}
        if start is None:
            return {**options, "startingOffsets": "earliest"}
        start_ms = (as_utc(start) - EPOCH) // timedelta(milliseconds=1)
        return {
            **options,
            "startingTimestamp": str(start_ms),
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def read(self) -> DataFrame:
        return from_kafka_records(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def messages(self, start: datetime | None = None) -> DataFrame:
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.read_options(start))
            .load()
        )

    def append(self, messages: DataFrame, batch: Batch) -> None:
        records = to_kafka_records(messages, self.topic)
        records.write.format("kafka").options(**self.write_options()).mode(
            "append"
        ).save()


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    return records.select(
        col("partition").alias("log_partition"),
        col("offset").alias("msg_offset"),
        lit(None).cast("int").alias("element_index"),
        from_epoch_micros(unix_micros("timestamp")).alias("arrived_at"),
        col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    """Convert messages to Kafka records. Messages with a ``topic`` value are routed to ``<topic>.<message topic>``."""
    suffix = ["topic"] if "topic" in messages.columns else []
    return messages.select(
        concat_ws(".", lit(topic), *suffix).alias("topic"),
        col("payload").alias("value"),
    )


def open_log(spark: SparkSession, address: str) -> MessageLog:
    """Open the log at ``kafka://<servers>/<topic>[?<option>=<value>&...]`` or at a file system path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return ParquetLog(spark, address)
    if not url.netloc or not (topic := url.path.strip("/")):
        raise ValueError(
            "A Kafka address needs servers and a topic: kafka://<servers>/<topic>"
        )
    return KafkaLog(spark, url.netloc, topic, dict(parse_qsl(url.query)))


def follow_log(
    spark: SparkSession, address: str, files_per_batch: int | None = None
) -> MessageLog:
    """Open a log as a streaming source. Creates the folder if it is missing, so jobs can start in any order."""
    log = open_log(spark, address)
    if not isinstance(log, ParquetLog):
        return log
    Folder(spark, log.path).create()
    return replace(log, files_per_batch=files_per_batch)
