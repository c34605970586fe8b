"""Data-quality reports on the prediction history."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    grouping_id,
    hour,
    inline,
    lit,
    min_by,
    size,
    sort_array,
    struct,
)

from kerbside.feed.admission import has_complete_key
from kerbside.feed.validation import has_overlong_text
from kerbside.functions.clock import seconds, slot_start, to_local
from kerbside.functions.text import normal_name
from kerbside.model import PREDICTION_COLUMNS
from kerbside.operators.ordered import OrderedGroups, max_before
from kerbside.session import checkpoint_dataframe, prepare_lookup

ALLOWED_LATENESS_SECONDS = (15, 30, 60, 300, 1800, 3600)


def arrival_date() -> Column:
    """Return a row's UTC ingestion date."""
    return col("arrived_at").cast("date").alias("arrival_date")


def compute_field_quality(log: DataFrame) -> DataFrame:
    """Count the rows that cannot be deduplicated, stored, displayed or expired, per line and day."""
    checks = {
        "any_null": reduce(
            or_, (col(column).isNull() for column in PREDICTION_COLUMNS)
        ),
        "null_key": ~has_complete_key(),
        "never_expires": col("timetolive").isNull(),
        "too_long": has_overlong_text(),
        "expired_on_arrival": col("timetolive") <= col("arrived_at"),
        "fetched_in_future": col("timestamp_fetch") > col("arrived_at"),
    }
    return log.groupBy("linename", arrival_date()).agg(
        count("*").alias("total_rows"),
        *(count_if(condition).alias(name) for name, condition in checks.items())
    )


def count_watermark_drops(
    log: DataFrame, thresholds: Sequence[int] = ALLOWED_LATENESS_SECONDS
) -> DataFrame:
    """Count the rows a fetch-time watermark would drop per day, for each lateness threshold in seconds."""
    fetched = log.dropna(subset=["timestamp_fetch"]).select(
        "log_id", "timestamp_fetch", arrival_date()
    )
    rows = (
        OrderedGroups.of(fetched, [], ["log_id"])
        .scan(newest_before=max_before(col("timestamp_fetch")))
        .rows
    )
    lateness = col("newest_before") - col("timestamp_fetch")
    late_counts = [
        struct(
            lit(threshold).alias("allowed_seconds"),
            count_if(lateness > seconds(threshold)).alias("late_rows"),
        )
        for threshold in thresholds
    ]
    daily_counts = rows.groupBy("arrival_date").agg(
        count("*").alias("total_rows"), array(*late_counts).alias("losses")
    )
    return daily_counts.select("*", inline("losses")).select(
        "arrival_date", "allowed_seconds", "total_rows", "late_rows"
    )


def find_station_name_variants(log: DataFrame) -> DataFrame:
    """Find station names that differ only in case, whitespace or Unicode form, with their most frequent spelling."""
    counts = (
        log.dropna(subset=["stationname"])
        .groupBy("stationname")
        .agg(count("*").alias("row_count"))
    )
    spellings = checkpoint_dataframe(
        counts.withColumn("normal_name", normal_name("stationname"))
    )
    preferred_name = min_by("stationname", struct(-col("row_count"), "stationname"))
    groups = spellings.groupBy("normal_name").agg(
        preferred_name.alias("preferred_name"), count("*").alias("spellings")
    )
    variants = spellings.join(
        prepare_lookup(groups.where(col("spellings") > 1)), "normal_name"
    )
    return variants.select("stationname", "normal_name", "row_count", "preferred_name")


def find_vehicle_line_conflicts(log: DataFrame) -> DataFrame:
    """Find the one-minute windows in which a vehicle was reported on multiple lines."""
    return (
        log.where(col("linename").isNotNull() & (col("vehicleid") != ""))
        .groupBy(
            "vehicleid",
            slot_start("timestamp_fetch", 60).alias("minute_start"),
            "linename",
        )
        .count()
        .groupBy("vehicleid", "minute_start")
        .agg(
            sort_array(collect_list("linename")).alias("linenames"),
            F.sum("count").alias("row_count"),
        )
        .where(size("linenames") > 1)
    )


def compute_coverage_rollup(log: DataFrame) -> DataFrame:
    """Roll up prediction counts and exact distinct vehicle and station counts by local day, line and hour.

    A rollup with two distinct counts expands each row twelvefold, so rows are pre-aggregated first.
    The 15-minute buckets never cross a local hour boundary in any time zone.
    """
    quarter_hour = slot_start("arrived_at", 15 * 60).alias("quarter")
    bucket_counts = log.groupBy(
        quarter_hour, "linename", "vehicleid", "stationname"
    ).count()
    local_time = to_local("quarter")
    grain = get(lit(["hour", "line", "day", "all"]), bit_count(grouping_id()))
    return (
        bucket_counts.withColumns(
            {"local_date": local_time.cast("date"), "local_hour": hour(local_time)}
        )
        .rollup("local_date", "linename", "local_hour")
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("predictions"),
            count_distinct("vehicleid").alias("vehicles"),
            count_distinct("stationname").alias("stations"),
        )
        .select(
            "grain",
            "local_date",
            "linename",
            "local_hour",
            "predictions",
            "vehicles",
            "stations",
        )
    )
