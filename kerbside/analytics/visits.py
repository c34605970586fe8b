"""Sessionize predictions into visits, each tracking one vehicle's approach to one station.

Actual arrival times are not recorded. A visit counts as reached if its last prediction showed an
imminent arrival when it was fetched, and that prediction is then used as the inferred arrival time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lag,
    last,
    lit,
    struct,
    when,
)

from kerbside.feed.board import is_due
from kerbside.functions.clock import seconds, seconds_between, slot_start
from kerbside.model import APPROACH_KEY
from kerbside.operators.quantiles import group_distributions, quantile, weighted_sum
from kerbside.operators.salting import salted_join
from kerbside.session import checkpoint_dataframe, prepare_lookup

# Maximum gap between consecutive fetches in a visit; a longer gap starts a new one.
VISIT_GAP_SECONDS = 300

# A visit is reached if its last expected arrival is at most this long after the fetch time.
REACHED_WITHIN_SECONDS = 60

# An unreached visit has vanished if its line reported again within this inclusive range after its last fetch.
VANISHED_FROM_SECONDS = 60
VANISHED_TO_SECONDS = 300

SIGHTING_ORDER = ("timestamp_fetch", "log_id")


def filter_valid_sightings(log_df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column needed to assign them to a visit."""
    return log_df.dropna(subset=[*APPROACH_KEY, "timestamp_fetch", "expectedarrival"])


def is_same_visit(earlier_fetch: Column, later_fetch: Column) -> Column:
    """Return whether two consecutive fetches belong to the same visit; false if either is null."""
    return coalesce(
        later_fetch <= earlier_fetch + seconds(VISIT_GAP_SECONDS), lit(False)
    )


def _assign_slots(log_df: DataFrame) -> DataFrame:
    return filter_valid_sightings(log_df).withColumn(
        "slot", slot_start("timestamp_fetch", VISIT_GAP_SECONDS)
    )


def build_visit_slots(log_df: DataFrame) -> DataFrame:
    """Return one row per approach and five-minute slot, with its ``first`` and ``last`` row and its ``visit_id``.

    No gap within a slot can end a visit, so slots are pre-aggregated before the shuffle. The window that
    sessionizes them then processes at most 288 rows per approach and day, regardless of log volume.
    """
    slots_df = (
        _assign_slots(log_df)
        .groupBy("slot", *APPROACH_KEY)
        .agg(
            F.min(struct(*SIGHTING_ORDER, "expectedarrival")).alias("first"),
            F.max(struct(*SIGHTING_ORDER, "expectedarrival", "destinationname")).alias(
                "last"
            ),
            count("*").alias("predictions"),
            F.min("timetostation").alias("fewest_minutes"),
        )
    )
    approach_window = Window.partitionBy(*APPROACH_KEY).orderBy("slot")
    continues_visit = is_same_visit(
        lag("last.timestamp_fetch").over(approach_window), col("first.timestamp_fetch")
    )
    visit_start_id = when(~continues_visit, col("first.log_id"))
    return slots_df.withColumn(
        "visit_id", last(visit_start_id, ignorenulls=True).over(approach_window)
    )


def aggregate_visits(slots_df: DataFrame) -> DataFrame:
    """Aggregate the result of :func:`build_visit_slots` to one row per visit."""
    visits_df = slots_df.groupBy(*APPROACH_KEY, "visit_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("predictions").alias("predictions"),
        F.min("fewest_minutes").alias("fewest_minutes"),
    )
    return visits_df.select(
        "visit_id",
        *APPROACH_KEY,
        "last.destinationname",
        col("first.timestamp_fetch").alias("first_fetch"),
        col("last.timestamp_fetch").alias("last_fetch"),
        col("first.expectedarrival").alias("first_expected"),
        col("last.expectedarrival").alias("last_expected"),
        "predictions",
        _is_reached(col("last")).alias("reached"),
        "fewest_minutes",
    )


def _is_reached(last_row: Column) -> Column:
    return last_row["expectedarrival"] <= last_row["timestamp_fetch"] + seconds(
        REACHED_WITHIN_SECONDS
    )


def build_stop_visits(log_df: DataFrame) -> DataFrame:
    """Return one row per visit, identified by the ``log_id`` of its first row."""
    return aggregate_visits(build_visit_slots(log_df)).drop("fewest_minutes")


def arrivals(log_df: DataFrame) -> DataFrame:
    """Return the reached visits with their inferred ``arrival`` time."""
    reached_df = build_stop_visits(log_df).where("reached")
    return reached_df.select(
        "visit_id",
        *APPROACH_KEY,
        "destinationname",
        col("last_expected").alias("arrival"),
    )


def with_visit_bounds(log_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Join each prediction to its visit's first and last row, as the structs ``opening`` and ``closing``.

    ``slots_df`` is the checkpointed result of :func:`build_visit_slots`. ``error_seconds`` is the inferred
    arrival time minus the predicted one, or null if the visit was not reached.
    """
    visit_window = Window.partitionBy(*APPROACH_KEY, "visit_id")
    first_row = F.min("first").over(visit_window).alias("opening")
    last_row = F.max("last").over(visit_window).alias("closing")
    bounds_df = slots_df.select(
        "slot", *APPROACH_KEY, "predictions", first_row, last_row
    )
    joined_df = salted_join(
        _assign_slots(log_df),
        bounds_df,
        ["slot", *APPROACH_KEY],
        "log_id",
        "predictions",
    )
    error = when(
        _is_reached(col("closing")),
        seconds_between("expectedarrival", "closing.expectedarrival"),
    )
    return joined_df.withColumn("error_seconds", error)


def prediction_accuracy(log_df: DataFrame) -> DataFrame:
    """Compute prediction error statistics per line and countdown value in minutes."""
    scored_df = with_visit_bounds(
        log_df.dropna(subset=["timetostation"]),
        checkpoint_dataframe(build_visit_slots(log_df)),
    )
    errors_df = scored_df.dropna(subset=["error_seconds"]).withColumn(
        "abs_error", F.abs("error_seconds")
    )
    prediction_count = F.sum("count")
    return group_distributions(
        errors_df, ["linename", "timetostation"], "abs_error", "error_seconds"
    ).agg(
        prediction_count.alias("predictions"),
        (weighted_sum(col("error_seconds")) / prediction_count).alias("mean_error"),
        (weighted_sum(col("abs_error")) / prediction_count).alias("mean_abs_error"),
        quantile("abs_error", 90).alias("p90_abs_error"),
    )


def with_vanished(visits_df: DataFrame, log_df: DataFrame) -> DataFrame:
    """Add a ``vanished`` flag for visits that were not reached although their line kept reporting.

    Each line's fetches are bucketed into slots as wide as the search range, keeping the first and last of each.
    A range covers the end of one slot and the start of the next, so each visit needs only one lookup.
    """
    slot_seconds = VANISHED_TO_SECONDS - VANISHED_FROM_SECONDS
    slots_df = (
        filter_valid_sightings(log_df)
        .groupBy("linename", slot_start("timestamp_fetch", slot_seconds).alias("slot"))
        .agg(
            F.min("timestamp_fetch").alias("earliest"),
            F.max("timestamp_fetch").alias("latest"),
        )
    )
    current_slot_report = struct("slot", col("latest").alias("report"))
    next_slot_report = struct(
        (col("slot") - seconds(slot_seconds)).alias("slot"),
        col("earliest").alias("report"),
    )
    reports_df = (
        slots_df.select(
            "linename", inline(array(current_slot_report, next_slot_report))
        )
        .groupBy("linename", "slot")
        .agg(F.min("report").alias("report"), F.max("report").alias("next_report"))
    )
    range_start, range_end = (
        col("last_fetch") + seconds(offset)
        for offset in (VANISHED_FROM_SECONDS, VANISHED_TO_SECONDS)
    )
    has_report_in_range = col("report").between(range_start, range_end) | col(
        "next_report"
    ).between(range_start, range_end)
    return (
        visits_df.withColumn("slot", slot_start(range_start, slot_seconds))
        .join(prepare_lookup(reports_df), ["linename", "slot"], "left")
        .select(
            *visits_df.columns,
            (~col("reached") & has_report_in_range.eqNullSafe(True)).alias("vanished"),
        )
    )


def find_vanished_predictions(log_df: DataFrame) -> DataFrame:
    """Return the vanished visits, flagging those that had come within the board's horizon."""
    vanished_df = with_vanished(
        aggregate_visits(build_visit_slots(log_df)), log_df
    ).where("vanished")
    was_due = is_due(minutes="fewest_minutes").eqNullSafe(True)
    return vanished_df.select(
        "visit_id",
        *APPROACH_KEY,
        "last_fetch",
        "last_expected",
        was_due.alias("was_due"),
    )
