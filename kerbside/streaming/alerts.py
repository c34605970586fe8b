"""Monitors that raise alerts when a vehicle is due or delayed, or a line stops sending data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    desc,
    expr,
    lead,
    lit,
    struct,
)

from kerbside.feed.board import is_due
from kerbside.functions.clock import seconds, slot_start, time_literal
from kerbside.model import APPROACH_KEY, APPROACH_SCHEMA, POLL_INTERVAL_SECONDS
from kerbside.operators.chains import select_chain_rows
from kerbside.operators.ordered import OrderedGroups, max_before
from kerbside.operators.picks import among, first_per_key
from kerbside.session import cached
from kerbside.sources.batch_log import Batch, BatchLog
from kerbside.sources.snapshots import TableLayout, MergeOnReadTable, SnapshotTable
from kerbside.streaming.monitor import OrderedMonitor
from kerbside.streaming.run import BatchSpan


class DueAlerts(OrderedMonitor):
    """Alerts when a vehicle is within five minutes of a station, then suppresses repeats for ten minutes.

    The state holds the alerts from the last ten minutes.
    """

    ORDER = ("arrived_at", "log_id")
    SCHEMA = f"log_id bigint, arrived_at timestamp_ntz, {APPROACH_SCHEMA}, timetostation int, expectedarrival timestamp_ntz"
    QUIET_SECONDS = 600

    def __init__(self, spark: SparkSession, folder: str):
        self._alerts = BatchLog(spark, f"{folder}/alerts", self.SCHEMA)
        self._recent = SnapshotTable(
            spark, f"{folder}/recent", TableLayout(self.SCHEMA)
        )

    def prepare(self, predictions: DataFrame) -> DataFrame:
        due = predictions.dropna(subset=APPROACH_KEY).where(
            is_due() & (col("timetolive") > col("arrived_at"))
        )
        return due.select(
            "log_id", "arrived_at", *APPROACH_KEY, "timetostation", "expectedarrival"
        )

    def take(self, rows: DataFrame, batch: Batch, span: BatchSpan) -> None:
        recent_alerts = self._recent.read()
        cooldown_end = col("arrived_at") + seconds(self.QUIET_SECONDS)
        candidates = rows.withColumn("is_new", lit(True)).unionByName(
            recent_alerts, allowMissingColumns=True
        )
        deduped = first_per_key(candidates, [*APPROACH_KEY, "arrived_at"], ["log_id"])
        deduped = deduped.withColumn(
            "free_at", cooldown_end + expr("INTERVAL 1 MICROSECOND")
        )
        alerts = self._alerts.append(
            select_chain_rows(deduped, APPROACH_KEY, "arrived_at", "free_at").where(
                "is_new"
            ),
            batch,
        )
        self._recent.replace(
            recent_alerts.unionByName(alerts).where(
                cooldown_end >= time_literal(span.last[0])
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class DelayAlerts(OrderedMonitor):
    """Alerts when an expected arrival is delayed by two minutes or more between fetches at most five minutes apart.

    A row is accepted only if it was fetched later than all preceding rows, so late and duplicate rows never alert.
    The state holds the latest accepted row per approach, partitioned by fetch date. Each batch reads state from
    five minutes before its earliest fetch onwards, since older rows can neither suppress nor trigger an alert.
    """

    ORDER = ("log_id",)
    SCHEMA = (
        f"log_id bigint, {APPROACH_SCHEMA}, "
        "timestamp_fetch timestamp_ntz, old_expected timestamp_ntz, new_expected timestamp_ntz"
    )
    STATE = TableLayout(
        f"log_id bigint, {APPROACH_SCHEMA}, timestamp_fetch timestamp_ntz, expectedarrival timestamp_ntz",
        day_of="timestamp_fetch",
    )
    SLIP_SECONDS = 120
    MAX_FETCH_GAP_SECONDS = 300

    def __init__(self, spark: SparkSession, folder: str):
        self._alerts = BatchLog(spark, f"{folder}/alerts", self.SCHEMA)
        self._counted = MergeOnReadTable(
            spark, f"{folder}/last-counted", self.STATE, self._last_counted
        )

    @staticmethod
    def _last_counted(rows: DataFrame) -> DataFrame:
        return first_per_key(rows, APPROACH_KEY, [desc("timestamp_fetch"), "log_id"])

    def prepare(self, predictions: DataFrame) -> DataFrame:
        return predictions.select(
            "log_id", *APPROACH_KEY, "timestamp_fetch", "expectedarrival"
        ).dropna()

    def take(self, rows: DataFrame, batch: Batch, span: BatchSpan) -> None:
        self._alerts.append(
            self._slips(self._counted_before(rows).unionByName(rows)), batch
        )
        self._counted.upsert(self._last_counted(rows), batch)

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _counted_before(self, rows: DataFrame) -> DataFrame:
        (lookback_start,) = rows.agg(
            F.min("timestamp_fetch") - seconds(self.MAX_FETCH_GAP_SECONDS)
        ).first()
        return self._counted.read(
            lambda state: among(state.read_since(lookback_start), rows, APPROACH_KEY)
        )

    def _slips(self, rows: DataFrame) -> DataFrame:
        fetched_at = col("timestamp_fetch")
        expected_at = col("expectedarrival")
        previous = col("old")
        latest_fetch_then_earliest_row = struct(
            fetched_at, bitwise_not("log_id").alias("earliness"), expected_at
        )
        ordered_groups = OrderedGroups.of(rows, APPROACH_KEY, ["log_id"])
        with_previous = ordered_groups.scan(
            old=max_before(latest_fetch_then_earliest_row)
        ).rows
        return with_previous.where(
            (fetched_at > previous["timestamp_fetch"])
            & (
                fetched_at
                <= previous["timestamp_fetch"] + seconds(self.MAX_FETCH_GAP_SECONDS)
            )
            & (expected_at >= previous["expectedarrival"] + seconds(self.SLIP_SECONDS))
        ).withColumns(
            {"old_expected": previous["expectedarrival"], "new_expected": expected_at}
        )


class SilentLines(OrderedMonitor):
    """Detects gaps of more than three polling intervals in a line's data. A gap stays open until data resumes.

    The current time comes from the stream's latest row, not the wall clock. The state holds when each line
    was last seen.
    """

    ORDER = ("arrived_at",)
    SILENCES = TableLayout(
        "linename string, silent_from timestamp_ntz, resumed_at timestamp_ntz",
        "silent_from",
    )
    STATE = TableLayout("linename string, last_heard timestamp_ntz, is_silent boolean")
    SILENT_SECONDS = 3 * POLL_INTERVAL_SECONDS

    def __init__(self, spark: SparkSession, folder: str):
        self._silences = MergeOnReadTable(
            spark, f"{folder}/silences", self.SILENCES, self._closed_over_open
        )
        self._lines = SnapshotTable(spark, f"{folder}/lines", self.STATE)

    @staticmethod
    def _closed_over_open(gaps: DataFrame) -> DataFrame:
        return gaps.groupBy("linename", "silent_from").agg(
            F.max("resumed_at").alias("resumed_at")
        )

    def prepare(self, predictions: DataFrame) -> DataFrame:
        return predictions.select("linename", "arrived_at")

    def take(self, rows: DataFrame, batch: Batch, span: BatchSpan) -> None:
        # A reportable gap is longer than one bucket, so only each bucket's first and last timestamps matter.
        buckets = rows.groupBy(
            "linename", slot_start("arrived_at", self.SILENT_SECONDS).alias("slot")
        ).agg(
            F.min("arrived_at").alias("first_heard"),
            F.max("arrived_at").alias("last_heard"),
        )
        state = self._lines.read().withColumnRenamed("is_silent", "was_reported")
        resumed_at = lead("first_heard").over(
            Window.partitionBy("linename").orderBy("slot")
        )
        with cached(
            buckets.unionByName(state, allowMissingColumns=True).withColumn(
                "resumed_at", resumed_at
            )
        ) as activity:
            stream_time = time_literal(span.last[0])
            is_last = col("resumed_at").isNull()
            flagged = activity.withColumn(
                "is_silent",
                coalesce("resumed_at", stream_time)
                > col("last_heard") + seconds(self.SILENT_SECONDS),
            )
            is_gap_update = col("is_silent") & ~(
                is_last & col("was_reported").eqNullSafe(True)
            )
            gap_updates = flagged.where(is_gap_update & col("linename").isNotNull())
            self._silences.upsert(
                gap_updates.withColumnRenamed("last_heard", "silent_from"), batch
            )
            self._lines.replace(flagged.where(is_last), batch)

    def read(self) -> DataFrame:
        return self._silences.read()
