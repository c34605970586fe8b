"""Monitors that maintain tables of inserted, distinct or latest predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.feed.admission import select_incremental_inserts
from kerbside.feed.board import get_latest_per_approach
from kerbside.functions.clock import time_literal
from kerbside.model import (
    APPROACH_KEY,
    PREDICTION_COLUMNS,
    PREDICTION_SCHEMA,
    UNIQUE_KEY,
)
from kerbside.operators.picks import null_safe_anti_join
from kerbside.operators.pruning import build_time_range_filter
from kerbside.sources.arrivals import find_conflicting_rows
from kerbside.sources.batch_log import Batch
from kerbside.sources.snapshots import TableLayout, MergeOnReadTable, SnapshotTable
from kerbside.streaming.monitor import UnorderedMonitor, OrderedMonitor
from kerbside.streaming.run import BatchSpan


class Admissions(OrderedMonitor):
    """Records every row inserted into a table with a TTL sweep every 300 seconds, along with its deletion time.

    The output is append-only and doubles as the state: an inserted row blocks its key until a sweep deletes it.
    """

    ORDER = ("arrived_at", "log_id")
    SCHEMA = (
        "log_id bigint, vehicleid string, stationname string, expectedarrival timestamp_ntz, "
        "arrived_at timestamp_ntz, swept_at timestamp_ntz, timetolive timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._admitted = SnapshotTable(
            spark, folder, TableLayout(self.SCHEMA, "expectedarrival", "arrival_date")
        )

    def prepare(self, predictions: DataFrame) -> DataFrame:
        return predictions.select("log_id", *UNIQUE_KEY, "arrived_at", "timetolive")

    def take(self, batch_df: DataFrame, batch: Batch, span: BatchSpan) -> None:
        start_time, end_time = span.first[0], span.last[0]
        is_active = col("swept_at").isNull() | (
            col("swept_at") > time_literal(start_time)
        )
        existing_df = (
            find_conflicting_rows(self._admitted, batch_df)
            .where(is_active)
            .drop("swept_at")
        )
        self._admitted.append(
            select_incremental_inserts(
                batch_df, existing_df, ["log_id"], end_time - start_time
            ),
            batch,
        )
        self._admitted.compact()

    def read(self) -> DataFrame:
        return self._admitted.read().drop("timetolive")


class DistinctPredictions(UnorderedMonitor):
    """Deduplicates predictions, regardless of how late a duplicate or an original arrives.

    Duplicates share a fetch time, so each batch is compared only with the output rows in its time
    range. No other state is kept.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = SnapshotTable(
            spark,
            folder,
            TableLayout(PREDICTION_SCHEMA, "timestamp_fetch", "fetch_date"),
        )

    def prepare(self, predictions: DataFrame) -> DataFrame:
        return predictions.select(*PREDICTION_COLUMNS)

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        new_df = batch_df.distinct()
        if days := self._table.days_of(batch_df):
            time_filter = (
                build_time_range_filter(batch_df, "timestamp_fetch")
                | col("timestamp_fetch").isNull()
            )
            new_df = null_safe_anti_join(
                new_df, self._table.read(days).where(time_filter), PREDICTION_COLUMNS
            )
        self._table.append(new_df, batch)
        self._table.compact()

    def read(self) -> DataFrame:
        return self._table.read()


class LatestPredictions(UnorderedMonitor):
    """Maintains the most recently fetched prediction per line, vehicle and station, regardless of delivery order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(
            spark,
            folder,
            TableLayout(f"log_id bigint, {PREDICTION_SCHEMA}"),
            self._newest,
        )

    @staticmethod
    def _newest(df: DataFrame) -> DataFrame:
        return get_latest_per_approach(df, ["log_id"])

    def prepare(self, predictions: DataFrame) -> DataFrame:
        return predictions.dropna(subset=[*APPROACH_KEY, "timestamp_fetch"]).select(
            "log_id", *PREDICTION_COLUMNS
        )

    def take(self, batch_df: DataFrame, batch: Batch) -> None:
        self._table.upsert(self._newest(batch_df), batch)

    def read(self) -> DataFrame:
        return self._table.read()
