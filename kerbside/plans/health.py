"""Queries for source health, data quality and data volume."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import estimates, quality, source_health
from kerbside.session import new_scratch_path
from kerbside.sources.capture import poll_responses, prediction_log, raw_messages


def poll_health(spark: SparkSession, capture: str) -> DataFrame:
    """Summarise failures, empty responses, prediction counts and response latency per line and hour."""
    return source_health.poll_health(poll_responses(spark, capture).read_for_parsing())


def feed_outages(spark: SparkSession, capture: str) -> DataFrame:
    """Find periods of consecutive failed polls for each line."""
    return source_health.feed_outages(poll_responses(spark, capture).read_for_parsing())


def frozen_feeds(spark: SparkSession, capture: str) -> DataFrame:
    """Find periods in which the source repeatedly returned the same stale predictions."""
    return source_health.frozen_feeds(poll_responses(spark, capture).read_for_parsing())


def payload_schema_drift(spark: SparkSession, capture: str) -> DataFrame:
    """Report the fields and JSON types observed in raw payloads to detect schema drift."""
    return source_health.detect_schema_drift(
        raw_messages(spark, capture).read_for_parsing()
    )


def field_quality(spark: SparkSession, capture: str) -> DataFrame:
    """Count rows that cannot be deduplicated, stored, displayed or expired, per line and day."""
    return quality.compute_field_quality(prediction_log(spark, capture).read())


def lateness_budget(spark: SparkSession, capture: str) -> DataFrame:
    """Count the late rows a stream would drop for each candidate watermark delay."""
    return quality.count_watermark_drops(prediction_log(spark, capture).read())


def station_spellings(spark: SparkSession, capture: str) -> DataFrame:
    """Find station names with multiple spelling variants."""
    return quality.find_station_name_variants(prediction_log(spark, capture).read())


def vehicle_line_conflicts(spark: SparkSession, capture: str) -> DataFrame:
    """Find vehicles reported on multiple lines in the same minute."""
    return quality.find_vehicle_line_conflicts(prediction_log(spark, capture).read())


def coverage_rollup(spark: SparkSession, capture: str) -> DataFrame:
    """Count predictions, vehicles and stations per local date, line and hour, with subtotals."""
    return quality.compute_coverage_rollup(prediction_log(spark, capture).read())


def approx_distinct_keys(spark: SparkSession, capture: str) -> DataFrame:
    """Write a distinct-key sketch per line and day, then merge the sketches to estimate coarser-grained counts."""
    sketch_path = new_scratch_path(spark, "key-sketches")
    sketches_df = estimates.key_sketches(prediction_log(spark, capture).read())
    sketches_df.write.parquet(sketch_path)
    return estimates.distinct_keys(
        spark.read.schema(sketches_df.schema).parquet(sketch_path)
    )


def approx_lag_quantiles(spark: SparkSession, capture: str) -> DataFrame:
    """Estimate quantiles of prediction ingestion lag per line."""
    return estimates.estimate_lag_quantiles(prediction_log(spark, capture).read())


def approx_busiest_stations(spark: SparkSession, capture: str) -> DataFrame:
    """Return the most frequent stations in the feed per day, with approximate row counts."""
    return estimates.estimate_busiest_stations(prediction_log(spark, capture).read())
