"""Measure countdown accuracy against when vehicles were later reported as due."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, least, lit, when

from kerbside.functions.clock import seconds, seconds_between
from kerbside.model import APPROACH_KEY, APPROACH_SCHEMA
from kerbside.operators.ordered import OrderedGroups, first_after
from kerbside.operators.picks import among
from kerbside.sources.batch_log import Batch
from kerbside.sources.snapshots import TableLayout, MergeOnReadTable
from kerbside.streaming.monitor import UnorderedMonitor


class CountdownCheck(UnorderedMonitor):
    """Matches each four-minute announcement to the vehicle's first due event in the next 15 minutes.

    Either side may arrive first and arbitrarily late, which a watermarked stream-stream join cannot support.
    Both sides are stored in date-partitioned tables, and each batch is matched against stored rows with the
    same approach keys and nearby timestamps.
    """

    ANNOUNCEMENTS = TableLayout(
        f"log_id bigint, {APPROACH_SCHEMA}, at timestamp_ntz, due_at timestamp_ntz",
        "at",
    )
    DUE_MOMENTS = TableLayout(f"{APPROACH_SCHEMA}, at timestamp_ntz", "at")
    ANNOUNCED_MINUTES = 4
    MAX_WAIT_SECONDS = 900

    def __init__(self, spark: SparkSession, folder: str):
        self._announcements = MergeOnReadTable(
            spark, f"{folder}/announcements", self.ANNOUNCEMENTS, self._earliest_match
        )
        self._due_moments = MergeOnReadTable(
            spark, f"{folder}/due-moments", self.DUE_MOMENTS, DataFrame.distinct
        )

    @staticmethod
    def _earliest_match(announcements: DataFrame) -> DataFrame:
        return announcements.groupBy("log_id", *APPROACH_KEY, "at").agg(
            F.min("due_at").alias("due_at")
        )

    def prepare(self, predictions: DataFrame) -> DataFrame:
        minutes = col("timetostation")
        relevant = predictions.where(
            (minutes == self.ANNOUNCED_MINUTES) | (minutes <= 0)
        )
        event_time = col("timestamp_fetch").alias("at")
        is_due = (minutes <= 0).alias("is_due")
        return relevant.select("log_id", *APPROACH_KEY, event_time, is_due).dropna()

    def take(self, rows: DataFrame, batch: Batch) -> None:
        new_due_events = rows.where("is_due").select(*APPROACH_KEY, "at").distinct()
        new_announcements = rows.where(~col("is_due")).select(
            "log_id", *APPROACH_KEY, "at", lit(True).alias("is_new")
        )
        announcements = new_announcements.unionByName(
            self._near(self._announcements, new_due_events), allowMissingColumns=True
        )
        due_events = new_due_events.unionByName(
            self._near(self._due_moments, new_announcements)
        ).distinct()
        earliest_due = least("due_at", "next_due")
        updates = self._with_next_due(announcements, due_events).where(
            col("is_new") | ~earliest_due.eqNullSafe(col("due_at"))
        )
        self._announcements.upsert(updates.withColumn("due_at", earliest_due), batch)
        self._due_moments.upsert(new_due_events, batch)

    def read(self) -> DataFrame:
        announcements = self._announcements.read().withColumnRenamed(
            "at", "announced_at"
        )
        return announcements.withColumn(
            "waited_seconds", seconds_between("announced_at", "due_at")
        )

    def _near(self, table: MergeOnReadTable, rows: DataFrame) -> DataFrame:
        """Read ``table`` for the approach keys and time range of ``rows``, padded by the maximum wait on each side."""
        event_time = col("at")
        max_wait = seconds(self.MAX_WAIT_SECONDS)
        time_bounds = rows.select(
            explode(array(event_time - max_wait, event_time + max_wait)).alias("at")
        )
        return table.read(
            lambda state: among(state.read_near(time_bounds), rows, APPROACH_KEY)
        )

    def _with_next_due(
        self, announcements: DataFrame, due_events: DataFrame
    ) -> DataFrame:
        """Add ``next_due``, the time of the first due event after each announcement within the maximum wait.

        Due events have a null ``log_id``, so they sort before an announcement with the same timestamp.
        """
        is_due_event = col("log_id").isNull()
        timeline = announcements.unionByName(due_events, allowMissingColumns=True)
        ordered_groups = OrderedGroups.of(
            timeline, APPROACH_KEY, ["at", "log_id"], save=True
        )
        matches = ordered_groups.scan(
            next_due=first_after(when(is_due_event, col("at")))
        ).rows.where(~is_due_event)
        is_within_max_wait = col("next_due") <= col("at") + seconds(
            self.MAX_WAIT_SECONDS
        )
        return matches.withColumn("next_due", when(is_within_max_wait, col("next_due")))
