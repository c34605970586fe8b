"""Time-to-live (TTL) rules for hiding and deleting predictions.

By default timestamps are compared in local wall-clock time, so during the repeated hour at the end
of DST an expired row can appear live, and vice versa. Pass ``clock="UTC"`` to compare instants.
A row that expires exactly now, or has a null TTL, is neither shown nor deleted.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    from_utc_timestamp,
    greatest,
    timestamp_seconds,
    to_utc_timestamp,
    unix_seconds,
    when,
)

from kerbside.functions.clock import (
    LARGEST_CLOCK_CHANGE,
    epoch_seconds,
    from_epoch_seconds,
    is_after,
    is_before,
    time_literal,
)
from kerbside.model import LOCAL_ZONE, SWEEP_INTERVAL_SECONDS


def is_live(as_of: datetime, clock: str = LOCAL_ZONE) -> Column:
    """Return whether a row's TTL is after ``as_of``."""
    return is_after("timetolive", as_of, clock)


def is_expired(as_of: datetime, clock: str = LOCAL_ZONE) -> Column:
    """Return whether a row's TTL is before ``as_of``. Never null."""
    return col("timetolive").isNotNull() & is_before("timetolive", as_of, clock)


def drop_expired(df: DataFrame, as_of: datetime, clock: str = LOCAL_ZONE) -> DataFrame:
    """Filter out the rows that are expired at ``as_of``."""
    return df.where(~is_expired(as_of, clock))


def swept_at(
    period_seconds: int = SWEEP_INTERVAL_SECONDS, clock: str = LOCAL_ZONE
) -> Column:
    """Return the time of the first sweep after ``arrived_at`` that would delete a row, or null if its TTL is null.

    Sweeps are assumed to run at every multiple of ``period_seconds``. The result is normally the first sweep
    after both the arrival and the first occurrence of the TTL in wall-clock time. If DST has ended by then,
    the row is retained until the wall clock passes the TTL again.
    """

    def next_sweep_after(unix_time: Column) -> Column:
        return (floor(unix_time / period_seconds) + 1) * period_seconds

    def to_local_seconds(unix_time: Column) -> Column:
        return unix_seconds(from_utc_timestamp(timestamp_seconds(unix_time), clock))

    local_expiry = to_local_seconds(floor(epoch_seconds("timetolive")).cast("long"))
    earliest_utc_expiry = unix_seconds(
        to_utc_timestamp(timestamp_seconds(local_expiry), clock)
    )
    first_sweep = next_sweep_after(
        greatest(floor(epoch_seconds("arrived_at")).cast("long"), earliest_utc_expiry)
    )
    remaining_seconds = local_expiry - to_local_seconds(first_sweep)
    return from_epoch_seconds(
        when(remaining_seconds < 0, first_sweep).otherwise(
            next_sweep_after(first_sweep + remaining_seconds)
        )
    )


def is_swept_by(
    as_of: datetime,
    period_seconds: int = SWEEP_INTERVAL_SECONDS,
    clock: str = LOCAL_ZONE,
) -> Column:
    """Return whether a scheduled sweep at or before ``as_of`` would delete a row. Never null."""
    time_to_live = col("timetolive")
    may_be_expired = time_to_live.isNotNull() & (
        time_to_live < time_literal(as_of + LARGEST_CLOCK_CHANGE)
    )
    return may_be_expired & (swept_at(period_seconds, clock) <= time_literal(as_of))
