"""Build the live board of vehicles that are about to reach a station."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from kerbside.feed.expiry import is_live
from kerbside.functions.clock import to_local
from kerbside.model import (
    APPROACH_KEY,
    HORIZON_MINUTES,
    LOCAL_ZONE,
    TIME_COLUMNS,
    TRACKED_LINES,
)
from kerbside.operators.picks import first_per_key

BOARD_COLUMNS = (
    *APPROACH_KEY,
    "timetostation",
    "towards",
    "destinationname",
    "expectedarrival",
)

# Passenger-facing column headings, in display order.
LABELS = {
    "linename": "Bus Line",
    "vehicleid": "Bus ID",
    "stationname": "Next Stop",
    "timetostation": "Arriving in",
    "expectedarrival": "Expected Arrival Time",
    "towards": "Direction",
    "destinationname": "Destination",
}

# Maps the source's value for a stop without a direction sign to its display placeholder.
DIRECTION_PLACEHOLDERS = {"null": "-"}


def is_due(
    horizon_minutes: int = HORIZON_MINUTES, minutes: str = "timetostation"
) -> Column:
    """Return whether the countdown is below the horizon; overdue vehicles also count as due."""
    return col(minutes) < horizon_minutes


def is_on_lines(lines: Sequence[str] | None) -> Column:
    """Return whether the line name exactly matches one of ``lines``, or is non-null if ``lines`` is None."""
    return (
        col("linename").isNotNull()
        if lines is None
        else col("linename").isin(list(lines))
    )


@dataclass(frozen=True)
class BoardRules:
    """Filter rules for the board. ``clock`` is the time zone used for wall-clock comparisons."""

    lines: Sequence[str] | None = TRACKED_LINES
    horizon_minutes: int = HORIZON_MINUTES
    clock: str = LOCAL_ZONE

    def allow(self, as_of: datetime) -> Column:
        """Return whether a row may be shown at ``as_of``. All three predicates are pushed down to the Parquet scan."""
        return (
            is_on_lines(self.lines)
            & is_due(self.horizon_minutes)
            & is_live(as_of, self.clock)
        )


TRACKED_BOARD = BoardRules()


def get_latest_per_approach(
    df: DataFrame, position_columns: Sequence[str], time_zone: str = "UTC"
) -> DataFrame:
    """Return the last-fetched row per line, vehicle and station. Nulls rank as latest; ties go to the later row."""
    fetch_time = (
        col("timestamp_fetch")
        if time_zone == "UTC"
        else to_local("timestamp_fetch", time_zone)
    )
    return first_per_key(
        df, APPROACH_KEY, [fetch_time.desc_nulls_first(), *map(desc, position_columns)]
    )


def select_board_rows(
    df: DataFrame, as_of: datetime, position_columns: Sequence[str], rules: BoardRules
) -> DataFrame:
    """Return the unformatted rows to show on the board.

    Filtering precedes deduplication, so an older prediction is shown when the latest is beyond the horizon.
    """
    return get_latest_per_approach(
        df.where(rules.allow(as_of)), position_columns, rules.clock
    )


def convert_to_local_time(df: DataFrame) -> DataFrame:
    """Convert the three timestamp columns to local wall-clock time."""
    return df.withColumns({column: to_local(column) for column in TIME_COLUMNS})


def with_direction_placeholder(df: DataFrame) -> DataFrame:
    """Substitute a dash for stops without a direction; unknown directions stay null."""
    return df.replace(DIRECTION_PLACEHOLDERS, subset=["towards"])


def format_board(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the board columns and ``extra_columns``, with local times and direction placeholders."""
    return with_direction_placeholder(convert_to_local_time(df)).select(
        *BOARD_COLUMNS, *extra_columns
    )


def build_live_board(
    df: DataFrame,
    as_of: datetime,
    position_columns: Sequence[str],
    rules: BoardRules = TRACKED_BOARD,
) -> DataFrame:
    """Build the board at ``as_of`` for all configured lines. ``position_columns`` define the insertion order."""
    return format_board(select_board_rows(df, as_of, position_columns, rules))


def format_for_display(board_df: DataFrame) -> DataFrame:
    """Rename the board columns to their headings, in display order."""
    return board_df.select(
        *(col(column).alias(label) for column, label in LABELS.items())
    )
