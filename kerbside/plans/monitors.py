"""Queries that run each streaming monitor over the full prediction history."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.session import new_scratch_path
from kerbside.sources.capture import prediction_log
from kerbside.streaming.activity import FleetSize, LineActivity, VehicleSessions
from kerbside.streaming.alerts import DelayAlerts, DueAlerts, SilentLines
from kerbside.streaming.countdown import CountdownCheck
from kerbside.streaming.monitor import Monitor
from kerbside.streaming.run import StreamRun
from kerbside.streaming.tables import Admissions, DistinctPredictions, LatestPredictions


def _run_monitor(kind: type[Monitor], spark: SparkSession, capture: str) -> DataFrame:
    scratch_dir = new_scratch_path(spark, kind.__name__)
    monitor = kind(spark, f"{scratch_dir}/result")
    monitor.start(
        prediction_log(spark, capture).stream(), StreamRun.draining(scratch_dir)
    ).awaitTermination()
    return monitor.read()


def store_with_sweeps(spark: SparkSession, capture: str) -> DataFrame:
    """Return every row inserted into the arrivals table, including keys reinserted after TTL cleanup."""
    return _run_monitor(Admissions, spark, capture)


def stream_drop_redeliveries(spark: SparkSession, capture: str) -> DataFrame:
    """Deduplicate predictions, dropping redeliveries and repeats from frozen feeds."""
    return _run_monitor(DistinctPredictions, spark, capture)


def stream_latest_prediction(spark: SparkSession, capture: str) -> DataFrame:
    """Return the latest prediction per line, vehicle and station."""
    return _run_monitor(LatestPredictions, spark, capture)


def stream_line_activity(spark: SparkSession, capture: str) -> DataFrame:
    """Count total, due-soon and late-arriving predictions per line over five-minute sliding windows."""
    return _run_monitor(LineActivity, spark, capture)


def stream_approx_fleet(spark: SparkSession, capture: str) -> DataFrame:
    """Estimate the number of vehicles in service per 15-minute window."""
    return _run_monitor(FleetSize, spark, capture)


def stream_vehicle_sessions(spark: SparkSession, capture: str) -> DataFrame:
    """Group each vehicle's predictions into in-service sessions."""
    return _run_monitor(VehicleSessions, spark, capture)


def stream_due_alerts(spark: SparkSession, capture: str) -> DataFrame:
    """Emit one alert when a vehicle comes within five minutes of a station."""
    return _run_monitor(DueAlerts, spark, capture)


def stream_delay_alerts(spark: SparkSession, capture: str) -> DataFrame:
    """Emit an alert when a predicted arrival is delayed by at least two minutes between consecutive updates."""
    return _run_monitor(DelayAlerts, spark, capture)


def stream_silent_lines(spark: SparkSession, capture: str) -> DataFrame:
    """Detect lines with no data for more than three polling intervals and report when they resumed."""
    return _run_monitor(SilentLines, spark, capture)


def stream_countdown_check(spark: SparkSession, capture: str) -> DataFrame:
    """Match each four-minute prediction to the time the vehicle was actually reported as due."""
    return _run_monitor(CountdownCheck, spark, capture)
