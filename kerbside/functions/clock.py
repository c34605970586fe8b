"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

import math
from datetime import UTC, datetime, timedelta
from typing import NamedTuple
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    rpad,
    substring,
    timestamp_add,
    when,
    window,
)

from kerbside.model import LOCAL_ZONE, TIME

EPOCH = datetime(1970, 1, 1)

# Timestamps further apart than the largest clock change have the same order in every time zone.
LARGEST_CLOCK_CHANGE = timedelta(hours=3)

# An ISO-8601 date or datetime, followed by an optional zone designator.
ISO_LOCAL_DATETIME = r"\d{4}-\d\d-\d\d(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
ISO_ZONE = r"Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"
ISO_TIME = rf"^({ISO_LOCAL_DATETIME})({ISO_ZONE})?\z"
# Regex replacements that convert ISO-8601 basic format to extended format, and decimal commas to points.
ISO_BASIC_TO_EXTENDED = (
    (r"^(\d{4})(\d\d)(\d\d)(?=T|\z)", "$1-$2-$3"),
    (r"T(\d\d)(\d\d)", "T$1:$2"),
    (r"(T\d\d:\d\d)(\d\d)", "$1:$2"),
    (",", "."),
)
MILLISECOND_WIDTH = len("1970-01-01T00:00:00.000")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def time_literal(moment: datetime) -> Column:
    """Return ``moment`` as a UTC timestamp literal. Plain ``F.lit`` would interpret it in the system time zone."""
    return lit(as_utc(moment).isoformat()).cast(TIME)


def seconds(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return expr(f"INTERVAL {count:d} SECONDS")


def exact_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal, so that sums have no rounding error."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double."""
    return exact_seconds(start, end).cast("double")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to decimal seconds since the Unix epoch."""
    return exact_seconds(time_literal(EPOCH), timestamp)


def from_epoch_seconds(unix_seconds: Column) -> Column:
    """Convert whole seconds since the Unix epoch to a timestamp."""
    return timestamp_add("SECOND", unix_seconds, time_literal(EPOCH))


def epoch_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (epoch_seconds(timestamp) * 1_000_000).cast("long")


def from_epoch_micros(unix_micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_add("MICROSECOND", unix_micros, time_literal(EPOCH))


def slot_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the tumbling window that contains ``timestamp``.

    As with ``F.window``, rows with a null timestamp are dropped and only one window is allowed per projection.
    """
    return window(timestamp, f"{window_seconds} seconds")["start"]


def to_local(timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to wall-clock time in ``zone``."""
    return convert_timezone(lit("UTC"), lit(zone), timestamp)


class Reading(NamedTuple):
    """The ``first`` and ``last`` UTC instants at which a wall-clock time occurs.

    They differ only for ambiguous times, where ``put_back`` is the DST transition between them.
    Otherwise all three fields are equal.
    """

    first: datetime
    put_back: datetime
    last: datetime

    @classmethod
    def at(cls, moment: datetime, clock: str = LOCAL_ZONE) -> "Reading":
        """Resolve the UTC instants that share the wall-clock time of ``moment`` in time zone ``clock``."""
        zone = ZoneInfo(clock)
        local_time = as_utc(moment).replace(tzinfo=UTC).astimezone(zone)
        first = local_time.replace(fold=0)
        last = local_time.replace(fold=1)
        search_range = range(math.ceil(first.timestamp()), math.ceil(last.timestamp()))
        transition = next(
            (
                candidate
                for second in search_range
                if (candidate := datetime.fromtimestamp(second, zone)).fold
            ),
            last,
        )
        return cls(as_utc(first), as_utc(transition), as_utc(last))


def is_after(column: str, moment: datetime, clock: str = LOCAL_ZONE) -> Column:
    """Return whether ``column`` is strictly after ``moment``, comparing wall-clock times in time zone ``clock``.

    Pass ``"UTC"`` to compare instants. The column is compared directly with literals, without
    per-row conversion, so the predicate is pushed down to the Parquet scan.
    """
    first, transition, last = map(time_literal, Reading.at(moment, clock))
    return (col(column) > first) & ((col(column) < transition) | (col(column) > last))


def is_before(column: str, moment: datetime, clock: str = LOCAL_ZONE) -> Column:
    """Return whether ``column`` is strictly before ``moment`` in wall-clock time. See :func:`is_after`."""
    first, transition, last = map(time_literal, Reading.at(moment, clock))
    return (col(column) < last) & ((col(column) < first) | (col(column) >= transition))


def parse_wall_clock(text: Column) -> Column:
    """Parse ISO-8601 ``text`` as a timestamp, ignoring its zone. Return null if it is invalid."""
    return coalesce(
        *(
            regexp_extract(candidate, ISO_TIME, 1).try_cast(TIME)
            for candidate in (text, _extended(text))
        )
    )


def parse_utc_millis(text: Column) -> Column:
    """Parse ISO-8601 ``text`` as a UTC timestamp truncated to milliseconds. Return null if it is invalid.

    Every ``Z`` is stripped first, since the source sometimes duplicates it. Numeric offsets are applied.
    """
    stripped = replace(text, lit("Z"))

    def parse_millis(datetime_text: Column) -> Column:
        return substring(datetime_text, 1, MILLISECOND_WIDTH).try_cast(TIME)

    local_text, zone = (
        regexp_extract(_extended(stripped), ISO_TIME, group) for group in (1, 2)
    )
    return when(
        stripped.rlike(rf"^{ISO_LOCAL_DATETIME}\z"), parse_millis(stripped)
    ).otherwise(parse_millis(local_text) - _parse_utc_offset(zone))


def _extended(text: Column) -> Column:
    for pattern, replacement in ISO_BASIC_TO_EXTENDED:
        text = regexp_replace(text, pattern, replacement)
    return text


def _parse_utc_offset(designator: Column) -> Column:
    """Parse ``+hh``, ``+hhmm`` or ``+hh:mm`` as an interval. An empty string gives a zero offset."""
    hhmm = rpad(replace(designator, lit(":")), 5, "0").try_cast("int")
    return ((hhmm / 100).cast("int") * 60 + hhmm % 100).cast("interval minute")
