"""Sources for a capture, a directory with one Parquet table for each stage of the feed."""

from pyspark.sql import SparkSession

from kerbside.model import PREDICTION_SCHEMA
from kerbside.sources.logs import ParquetLog
from kerbside.sources.parquet import ParquetSource

POLL_SCHEMA = "poll_id bigint, linename string, requested_at timestamp_ntz, elapsed_ms int, http_status int, response_body string"
HISTORY_SCHEMA = f"log_id bigint, arrived_at timestamp_ntz, {PREDICTION_SCHEMA}"
STORED_SCHEMA = f"row_id bigint, {PREDICTION_SCHEMA}"


def poll_responses(spark: SparkSession, capture: str) -> ParquetSource:
    """Open the landed API responses, which may contain duplicate polls."""
    return ParquetSource(spark, f"{capture}/poll_responses.parquet", POLL_SCHEMA)


def raw_messages(spark: SparkSession, capture: str) -> ParquetLog:
    """Open the raw log, which has one JSON array of predictions per poll."""
    return ParquetLog(spark, f"{capture}/raw_messages.parquet")


def clean_messages(spark: SparkSession, capture: str) -> ParquetLog:
    """Open the clean log, which has one JSON object per prediction."""
    return ParquetLog(spark, f"{capture}/clean_messages.parquet")


def prediction_log(spark: SparkSession, capture: str) -> ParquetSource:
    """Open the full, unfiltered history of cleaned and typed predictions."""
    return ParquetSource(spark, f"{capture}/prediction_log.parquet", HISTORY_SCHEMA)


def stored_arrivals(spark: SparkSession, capture: str) -> ParquetSource:
    """Open the captured copy of the arrivals table, where ``row_id`` follows insertion order."""
    return ParquetSource(spark, f"{capture}/stored_arrivals.parquet", STORED_SCHEMA)
