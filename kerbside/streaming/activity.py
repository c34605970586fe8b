"""Line and vehicle activity monitors. Rows may arrive out of order, and late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from kerbside.analytics.estimates import HLL_BITS
from kerbside.feed.board import is_due
from kerbside.functions.clock import seconds, slot_start
from kerbside.operators.picks import first_per_key
from kerbside.session import configured
from kerbside.sources.batch_log import Batch
from kerbside.sources.snapshots import TableLayout, MergeOnReadTable
from kerbside.streaming.monitor import UnorderedMonitor
from kerbside.streaming.run import StreamRun

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _filter_known_vehicles(predictions: DataFrame) -> DataFrame:
    return predictions.where(
        (col("vehicleid") != "") & col("timestamp_fetch").isNotNull()
    )


class WindowedAggregation(UnorderedMonitor):
    """A windowed aggregation backed by Spark's state store that upserts updated windows into a table.

    State is one small row per key and window, regardless of the number of predictions. Windows are never
    evicted, so the state is kept in RocksDB rather than on the heap.
    """

    output_mode = "update"
    SCHEMA: str
    KEYS: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(
            spark, folder, TableLayout(self.SCHEMA, "window_start"), self._most_complete
        )

    def start(self, predictions: DataFrame, run: StreamRun) -> StreamingQuery:
        with configured(predictions.sparkSession, ROCKSDB_STATE_SETTINGS):
            return super().start(predictions, run)

    def _most_complete(self, aggregates: DataFrame) -> DataFrame:
        return first_per_key(aggregates, self.KEYS, [desc("predictions")])

    def take(self, rows: DataFrame, batch: Batch) -> None:
        if self._table.holds(batch):
            # Spark only commits a batch's state when its rows are consumed, so a replayed batch must still run.
            rows.write.format("noop").mode("append").save()
        self._table.upsert(rows, batch)

    def read(self) -> DataFrame:
        return self._table.read()


class LineActivity(WindowedAggregation):
    """Counts total, due-soon and late-arriving predictions per line over a five-minute sliding window."""

    SCHEMA = "linename string, window_start timestamp_ntz, predictions bigint, due_soon bigint, late_rows bigint"
    KEYS = ("linename", "window_start")
    LATE_SECONDS = 300

    def prepare(self, predictions: DataFrame) -> DataFrame:
        is_late = col("arrived_at") > col("timestamp_fetch") + seconds(
            self.LATE_SECONDS
        )
        return (
            predictions.dropna(subset=["linename"])
            .select(
                "linename",
                "timestamp_fetch",
                is_due().alias("is_due"),
                is_late.alias("is_late"),
            )
            .groupBy(
                "linename",
                window("timestamp_fetch", "5 minutes", "1 minute")["start"].alias(
                    "window_start"
                ),
            )
            .agg(
                count("*").alias("predictions"),
                count_if("is_due").alias("due_soon"),
                count_if("is_late").alias("late_rows"),
            )
        )


class FleetSize(WindowedAggregation):
    """Estimates the number of distinct vehicles in service per 15-minute tumbling window."""

    SCHEMA = "window_start timestamp_ntz, predictions bigint, vehicles bigint"
    KEYS = ("window_start",)

    def prepare(self, predictions: DataFrame) -> DataFrame:
        approx_vehicle_count = hll_sketch_estimate(
            hll_sketch_agg("vehicleid", HLL_BITS)
        )
        return (
            _filter_known_vehicles(predictions)
            .groupBy(slot_start("timestamp_fetch", 15 * 60).alias("window_start"))
            .agg(
                count("*").alias("predictions"), approx_vehicle_count.alias("vehicles")
            )
        )


class VehicleSessions(UnorderedMonitor):
    """Groups each vehicle's activity into sessions that end after more than 20 minutes of inactivity.

    The table has one row per session and station, so distinct station counts stay exact when a late
    row merges two sessions.
    """

    SCHEMA = (
        "vehicleid string, session_start timestamp_ntz, session_end timestamp_ntz, "
        "stationname string, predictions bigint"
    )
    GAP_SECONDS = 1200

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeOnReadTable(
            spark,
            folder,
            TableLayout(self.SCHEMA, "session_start"),
            self._join_sessions,
        )

    def prepare(self, predictions: DataFrame) -> DataFrame:
        fetched_at = col("timestamp_fetch")
        return _filter_known_vehicles(predictions).select(
            "vehicleid",
            fetched_at.alias("session_start"),
            fetched_at.alias("session_end"),
            "stationname",
            lit(1).alias("predictions"),
        )

    def take(self, rows: DataFrame, batch: Batch) -> None:
        self._table.upsert(self._join_sessions(rows), batch)

    def read(self) -> DataFrame:
        sessions = self._table.read().groupBy(
            "vehicleid", "session_start", "session_end"
        )
        return sessions.agg(
            F.sum("predictions").alias("predictions"),
            count("stationname").alias("stations"),
        )

    def _join_sessions(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are at most ``GAP_SECONDS`` apart.

        Sessions starting in the same 20-minute bucket always merge, so they are pre-aggregated and the
        window processes at most 72 rows per vehicle per day.
        """
        partial_sessions = partial_sessions.withColumn(
            "slot", slot_start("session_start", self.GAP_SECONDS)
        )
        vehicle_window = Window.partitionBy("vehicleid").orderBy("slot")
        previous_max_end = F.max("end").over(
            vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        continues_session = (
            col("start") <= previous_max_end + seconds(self.GAP_SECONDS)
        ).eqNullSafe(True)
        sessions = (
            partial_sessions.groupBy("vehicleid", "slot")
            .agg(
                F.min("session_start").alias("start"), F.max("session_end").alias("end")
            )
            .withColumn(
                "session_start",
                F.max(when(~continues_session, col("start"))).over(vehicle_window),
            )
            .withColumn(
                "session_end",
                F.max("end").over(Window.partitionBy("vehicleid", "session_start")),
            )
        )
        prediction_count = F.sum("predictions").alias("predictions")
        return (
            partial_sessions.groupBy("vehicleid", "slot", "stationname")
            .agg(prediction_count)
            .join(sessions, ["vehicleid", "slot"])
            .groupBy("vehicleid", "session_start", "session_end", "stationname")
            .agg(prediction_count)
        )
