"""Nightly report of service per line and day. Earlier days are recomputed when late data arrives."""

from collections.abc import Collection
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    make_dt_interval,
    try_divide,
    when,
)

from kerbside.analytics import service, visits
from kerbside.functions.clock import time_literal, to_local
from kerbside.model import APPROACH_SCHEMA
from kerbside.session import checkpoint_dataframe
from kerbside.sources.batch_log import Batch
from kerbside.sources.snapshots import TableLayout, SnapshotTable

_SIGHTINGS_LAYOUT = TableLayout(
    f"log_id bigint, {APPROACH_SCHEMA}, destinationname string, timetostation int, "
    "expectedarrival timestamp_ntz, timestamp_fetch timestamp_ntz, arrived_at timestamp_ntz",
    day_of="timestamp_fetch",
)
_VISITS_LAYOUT = TableLayout(
    f"visit_id bigint, {APPROACH_SCHEMA}, destinationname string, first_fetch timestamp_ntz, last_fetch timestamp_ntz, "
    "service_date date, arrival timestamp_ntz, vanished boolean, scored bigint, abs_errors double",
    day_of="service_date",
)
_REPORT_LAYOUT = TableLayout(
    "linename string, service_date date, visits bigint, vehicles bigint, reached bigint, vanished bigint, "
    "trips bigint, mean_wait double, mean_abs_error double",
    day_of="service_date",
)

# Maximum time spans over which a row can extend a visit or decide its outcome, and an arrival can affect the next one.
_VISIT_MARGIN = timedelta(
    seconds=max(visits.VISIT_GAP_SECONDS, visits.VANISHED_TO_SECONDS)
)
_ARRIVAL_LOOKBACK = timedelta(
    seconds=max(service.MAX_HEADWAY_SECONDS, service.MAX_RUN_SECONDS)
)


class DailyReport:
    """An incremental report under ``folder`` that always matches a full recompute over all loaded rows.

    Loaded rows and their visits are persisted. Each load rebuilds only the visits close in time to its rows, and
    only the local service dates that contain those visits or the arrivals that follow them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._sightings = SnapshotTable(spark, f"{folder}/sightings", _SIGHTINGS_LAYOUT)
        self._visits = SnapshotTable(spark, f"{folder}/visits", _VISITS_LAYOUT)
        self.table = SnapshotTable(spark, f"{folder}/report", _REPORT_LAYOUT)

    def load(self, log_df: DataFrame, day: date) -> None:
        """Ingest the rows of ``log_df`` that arrived on the UTC date ``day``, unless that date is already loaded.

        Any interrupted load is completed first.
        """
        for pending_day in (
            self._sightings.snapshot().batches.keys() - self._visits.snapshot().batches
        ):
            self._revise(date.fromisoformat(pending_day))
        if not self._visits.snapshot().holds(_batch_for_day(day)):
            self._sightings.append(
                visits.filter_valid_sightings(log_df.where(_arrived_on(day))),
                _batch_for_day(day),
            )
            self._revise(day)

    def _revise(self, day: date) -> None:
        """Apply the rows of ``day`` to the report and then the visits. Committing the visits marks the load complete."""
        loaded_df = self._sightings.read().where(_arrived_on(day))
        min_fetch, max_fetch = loaded_df.agg(
            F.min("timestamp_fetch"), F.max("timestamp_fetch")
        ).first()
        if min_fetch is None:
            self._visits.append(self._visits.read(days=()), _batch_for_day(day))
            return
        is_affected = (col("last_fetch") >= _shift_time(min_fetch, -_VISIT_MARGIN)) & (
            col("first_fetch") <= _shift_time(max_fetch, _VISIT_MARGIN)
        )
        existing_visits = self._visits.read()
        visits_start, visits_end = (
            existing_visits.where(is_affected)
            .agg(F.min("first_fetch"), F.max("last_fetch"))
            .first()
        )
        start = time_literal(min(min_fetch, visits_start or min_fetch))
        end = _shift_time(max(max_fetch, visits_end or max_fetch), _VISIT_MARGIN)
        sightings = self._sightings.read().where(
            col("timestamp_fetch").between(start, end)
        )
        rebuilt_visits = checkpoint_dataframe(
            _build_visits(sightings).where(is_affected)
        )

        current_visits = existing_visits.where(~is_affected).unionByName(rebuilt_visits)
        affected_dates = _get_affected_dates(
            existing_visits.where(is_affected).unionByName(rebuilt_visits),
            current_visits,
        )
        partitions = [str(day) for day in affected_dates]
        summary_df = _build_summary(current_visits, affected_dates)
        self.table.rewrite(lambda _: summary_df, partitions, _batch_for_day(day))
        self._visits.rewrite(
            lambda existing_df: existing_df.where(~is_affected).unionByName(
                rebuilt_visits
            ),
            partitions,
            _batch_for_day(day),
        )
        self._sightings.compact()


def _batch_for_day(day: date) -> Batch:
    return Batch(day.isoformat(), 0)


def _shift_time(moment: datetime, delta: timedelta) -> Column:
    return time_literal(moment) + make_dt_interval(secs=lit(int(delta.total_seconds())))


def _arrived_on(day: date) -> Column:
    midnight = datetime.combine(day, time.min)
    return (col("arrived_at") >= time_literal(midnight)) & (
        col("arrived_at") < _shift_time(midnight, timedelta(days=1))
    )


def _build_visits(sightings: DataFrame) -> DataFrame:
    """Aggregate ``sightings`` into visits that match the visits table schema."""
    slots = checkpoint_dataframe(visits.build_visit_slots(sightings))
    error_totals = (
        visits.with_visit_bounds(sightings.dropna(subset=["timetostation"]), slots)
        .groupBy(col("opening.log_id").alias("visit_id"))
        .agg(
            count("error_seconds").alias("scored"),
            F.sum(F.abs("error_seconds")).alias("abs_errors"),
        )
    )
    return (
        visits.with_vanished(visits.aggregate_visits(slots), sightings)
        .join(error_totals, "visit_id", "left")
        .withColumn("service_date", to_local("last_fetch").cast("date"))
        .withColumn("arrival", when(col("reached"), col("last_expected")))
        .drop(
            "first_expected",
            "last_expected",
            "predictions",
            "reached",
            "fewest_minutes",
        )
    )


def _get_affected_dates(
    changed_visits: DataFrame, current_visits: DataFrame
) -> list[date]:
    """Return the service dates of ``changed_visits`` and of visits whose headway or trip may start from one of them."""
    min_arrival, max_arrival = changed_visits.agg(
        F.min("arrival"), F.max("arrival")
    ).first()
    if min_arrival is not None:
        is_affected = col("arrival").between(
            time_literal(min_arrival), _shift_time(max_arrival, _ARRIVAL_LOOKBACK)
        )
        changed_visits = changed_visits.unionByName(current_visits.where(is_affected))
    return [
        row.service_date
        for row in changed_visits.select("service_date").distinct().collect()
    ]


def _build_summary(current_visits: DataFrame, dates: Collection[date]) -> DataFrame:
    """Build the report rows for ``dates``. Arrivals on other dates are read only within the lookback window."""
    target_visits = current_visits.where(col("service_date").isin(list(dates)))
    min_arrival, max_arrival = target_visits.agg(
        F.min("arrival"), F.max("arrival")
    ).first()
    bounds = (
        (_shift_time(min_arrival, -_ARRIVAL_LOOKBACK), time_literal(max_arrival))
        if min_arrival
        else (lit(None), lit(None))
    )
    arrivals = current_visits.where(col("arrival").between(*bounds))
    headways = service.headways(arrivals).select("visit_id", "headway_seconds")
    trip_starts = service.find_trip_starts(arrivals).select(
        "visit_id", lit(True).alias("starts_trip")
    )
    return (
        target_visits.join(headways, "visit_id", "left")
        .join(trip_starts, "visit_id", "left")
        .groupBy("linename", "service_date")
        .agg(
            count("*").alias("visits"),
            count_distinct("vehicleid").alias("vehicles"),
            count("arrival").alias("reached"),
            count_if("vanished").alias("vanished"),
            count("starts_trip").alias("trips"),
            service.mean_wait().alias("mean_wait"),
            try_divide(F.sum("abs_errors"), F.sum("scored")).alias("mean_abs_error"),
        )
    )
