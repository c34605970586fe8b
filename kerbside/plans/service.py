"""Queries for stop visits, trips and service quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.analytics import revisions, service, visits
from kerbside.jobs.daily_report import DailyReport
from kerbside.session import new_scratch_path
from kerbside.sources.capture import prediction_log


def _load_arrivals(spark: SparkSession, capture: str) -> DataFrame:
    return visits.arrivals(prediction_log(spark, capture).read())


def stop_visits(spark: SparkSession, capture: str) -> DataFrame:
    """Return one row per vehicle approach to a station, with its arrival status and time."""
    return visits.build_stop_visits(prediction_log(spark, capture).read())


def prediction_accuracy(spark: SparkSession, capture: str) -> DataFrame:
    """Compute prediction error by line and displayed minutes to arrival."""
    return visits.prediction_accuracy(prediction_log(spark, capture).read())


def vanished_predictions(spark: SparkSession, capture: str) -> DataFrame:
    """Find announced vehicles that dropped out of the feed while their line kept reporting."""
    return visits.find_vanished_predictions(prediction_log(spark, capture).read())


def prediction_versions(spark: SparkSession, capture: str) -> DataFrame:
    """Build the version history of each predicted arrival time, with validity intervals (SCD Type 2)."""
    return revisions.prediction_versions(prediction_log(spark, capture).read())


def destination_changes(spark: SparkSession, capture: str) -> DataFrame:
    """Find trips that were terminated early or redirected en route."""
    return revisions.destination_changes(prediction_log(spark, capture).read())


def vehicle_trips(spark: SparkSession, capture: str) -> DataFrame:
    """Reconstruct vehicle trips with their stop sequences."""
    return service.vehicle_trips(_load_arrivals(spark, capture))


def headways(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the time between consecutive vehicles per line, station and direction."""
    return service.headways(_load_arrivals(spark, capture))


def line_waiting_times(spark: SparkSession, capture: str) -> DataFrame:
    """Compute the mean wait per line and hour of day, assuming passengers arrive at random."""
    return service.compute_waiting_times(headways(spark, capture))


def bunched_vehicles(spark: SparkSession, capture: str) -> DataFrame:
    """Find vehicle pairs that ran with short headways across several stations."""
    return service.find_bunched_vehicles(headways(spark, capture))


def link_travel_times(spark: SparkSession, capture: str) -> DataFrame:
    """Compute typical and high-percentile travel times between adjacent stations."""
    return service.link_travel_times(service.runs(_load_arrivals(spark, capture)))


def slow_runs(spark: SparkSession, capture: str) -> DataFrame:
    """Find individual runs between two stations that took more than twice the typical travel time."""
    return service.find_slow_runs(service.runs(_load_arrivals(spark, capture)))


def transfer_waits(spark: SparkSession, capture: str) -> DataFrame:
    """Match each arrival to the next vehicle on another line at the same station and compute the wait."""
    return service.transfer_waits(_load_arrivals(spark, capture))


def daily_line_report(spark: SparkSession, capture: str) -> DataFrame:
    """Build the daily per-line report incrementally, loading one ingestion date at a time like a nightly job."""
    log_df = prediction_log(spark, capture).read()
    report = DailyReport(spark, new_scratch_path(spark, "report"))
    for (ingestion_date,) in sorted(
        log_df.select(col("arrived_at").cast("date")).distinct().collect()
    ):
        report.load(log_df, ingestion_date)
    return report.table.read()
