"""Shared feature expressions and a time-based train/test split."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, hour, when

from kerbside.functions.clock import time_literal, to_local
from kerbside.session import checkpoint_dataframe


def split_train_test_by_time(
    df: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training rows (``settled_at`` before ``as_of``) and test rows (at or after it)."""
    df = checkpoint_dataframe(df)
    is_train = col("settled_at") < time_literal(as_of)
    return df.where(is_train), df.where(~is_train)


def is_timetabled() -> Column:
    """Flag predictions that expire before their expected arrival, which suggests they come from the timetable."""
    return (col("timetolive") < col("expectedarrival")).eqNullSafe(True)


def local_hour(timestamp_col: str) -> Column:
    """Return the hour of day in local time."""
    return hour(to_local(timestamp_col))


def bucketize(value: Column, min_bucket: int, max_bucket: int) -> Column:
    """Floor ``value`` and clip it to the bucket range, preserving nulls."""
    return (
        when(value < min_bucket, min_bucket)
        .when(value > max_bucket, max_bucket)
        .otherwise(floor(value))
        .cast("int")
    )
