"""Point-in-time reconstruction of the arrivals board from the prediction history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from kerbside.analytics.visits import (
    build_visit_slots,
    aggregate_visits,
    with_visit_bounds,
)
from kerbside.feed.admission import keep_first_writes
from kerbside.feed.board import (
    BoardRules,
    format_board,
    is_due,
    is_on_lines,
    get_latest_per_approach,
    select_board_rows,
)
from kerbside.functions.clock import (
    epoch_seconds,
    exact_seconds,
    from_epoch_seconds,
    seconds_between,
    time_literal,
)
from kerbside.model import APPROACH_KEY, REFRESH_INTERVAL_SECONDS
from kerbside.operators.envelope import upper_envelope
from kerbside.operators.pruning import build_time_range_filter
from kerbside.session import checkpoint_dataframe

ALL_LINES = BoardRules(lines=None)


def filter_arrived_by(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows ingested at or before ``as_of``."""
    return log.where(col("arrived_at") <= time_literal(as_of))


def get_board_rows_as_of(
    log: DataFrame, as_of: datetime, rules: BoardRules
) -> DataFrame:
    """Return the log rows displayed on the board at ``as_of``, ignoring TTL cleanup.

    Deduplication only drops a row in favour of one with the same expected arrival, so the scan is
    pruned to the expected arrival range of the rows eligible for display.
    """
    ingested = filter_arrived_by(log, as_of)
    is_eligible = rules.allow(as_of)
    candidates = ingested.where(
        build_time_range_filter(ingested.where(is_eligible), "expectedarrival")
        | is_eligible
    )
    return select_board_rows(
        keep_first_writes(candidates, ["log_id"]), as_of, ["log_id"], rules
    )


def replay(log: DataFrame, as_of: datetime, rules: BoardRules = ALL_LINES) -> DataFrame:
    """Return the board snapshot at ``as_of``, including each row's ``log_id``."""
    return format_board(get_board_rows_as_of(log, as_of, rules), "log_id")


def diff_boards(old_board: DataFrame, new_board: DataFrame) -> DataFrame:
    """Return the rows added, removed or changed between ``old_board`` and ``new_board``."""
    display_fields = struct(
        "timetostation", "expectedarrival", "towards", "destinationname"
    )
    old, new = col("old"), col("new")
    combined = old_board.select(*APPROACH_KEY, display_fields.alias("old")).unionByName(
        new_board.select(*APPROACH_KEY, display_fields.alias("new")),
        allowMissingColumns=True,
    )
    return (
        combined.groupBy(*APPROACH_KEY)
        .agg(F.max(old).alias("old"), F.max(new).alias("new"))
        .where(~old.eqNullSafe(new))
        .select(
            *APPROACH_KEY,
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_type"),
            old["timetostation"].alias("old_minutes"),
            new["timetostation"].alias("new_minutes"),
            old["expectedarrival"].alias("old_expected"),
            new["expectedarrival"].alias("new_expected"),
        )
    )


def find_stale_rows(
    log: DataFrame, as_of: datetime, rules: BoardRules = ALL_LINES
) -> DataFrame:
    """Return the board rows at ``as_of`` already superseded by a newer prediction with a different countdown."""
    required_cols = [*APPROACH_KEY, "log_id", "timestamp_fetch", "timetostation"]
    shown = checkpoint_dataframe(
        get_board_rows_as_of(log, as_of, rules).select(required_cols).dropna()
    )
    fetch_filter = build_time_range_filter(shown, "timestamp_fetch", open_ended=True)
    latest = get_latest_per_approach(
        filter_arrived_by(log, as_of)
        .where(fetch_filter)
        .select(required_cols)
        .dropna(),
        ["log_id"],
    )
    return (
        shown.alias("shown")
        .join(latest.alias("newest"), list(APPROACH_KEY))
        .where(
            "newest.timestamp_fetch > shown.timestamp_fetch AND newest.timetostation != shown.timetostation"
        )
        .select(
            col("shown.log_id").alias("shown_log_id"),
            *APPROACH_KEY,
            col("shown.timetostation").alias("shown_minutes"),
            col("newest.log_id").alias("newest_log_id"),
            col("newest.timetostation").alias("newest_minutes"),
            seconds_between("shown.timestamp_fetch", "newest.timestamp_fetch").alias(
                "behind_seconds"
            ),
        )
    )


def build_refresh_history(
    log: DataFrame, period_seconds: int = REFRESH_INTERVAL_SECONDS
) -> DataFrame:
    """Return each run of consecutive refreshes showing the same log row, for all lines, comparing times as instants."""
    return _compute_refresh_runs(log, period_seconds).drop(
        "timestamp_fetch", "expectedarrival"
    )


def compute_arrival_notice(
    log: DataFrame, period_seconds: int = REFRESH_INTERVAL_SECONDS
) -> DataFrame:
    """Count the refreshes showing each inferred arrival before and after it occurred, and compute its lead time.

    Counts come from run bounds rather than exploded refreshes, so a row displayed for months adds no extra cost.
    """
    slots = checkpoint_dataframe(build_visit_slots(log))
    runs = with_visit_bounds(_compute_refresh_runs(log, period_seconds), slots)

    def count_refreshes_until(end_col: str) -> Column:
        return greatest(
            floor(exact_seconds("first_refresh", end_col) / period_seconds).cast("long")
            + 1,
            lit(0),
        )

    refreshes_before = least(
        count_refreshes_until("closing.expectedarrival"),
        count_refreshes_until("last_refresh"),
    )
    refresh_stats = runs.groupBy(col("opening.log_id").alias("visit_id")).agg(
        F.sum(refreshes_before).alias("before"),
        F.sum(count_refreshes_until("last_refresh") - refreshes_before).alias("after"),
        F.min(
            when(refreshes_before > 0, struct("first_refresh", "timetostation"))
        ).alias("earliest"),
    )
    return (
        aggregate_visits(slots)
        .where("reached")
        .join(refresh_stats, "visit_id", "left")
        .select(
            "visit_id",
            *APPROACH_KEY,
            col("last_expected").alias("arrival"),
            *(
                coalesce(phase, lit(0)).alias(f"refreshes_{phase}")
                for phase in ("before", "after")
            ),
            seconds_between("earliest.first_refresh", "last_expected").alias(
                "notice_seconds"
            ),
            col("earliest.timetostation").alias("first_minutes"),
        )
    )


def _compute_refresh_runs(log: DataFrame, period_seconds: int) -> DataFrame:
    def ceil_to_refresh_index(time_col: str) -> Column:
        return ceil(epoch_seconds(time_col) / period_seconds).cast("long")

    fetch_is_null = col("timestamp_fetch").isNull().alias("fetch_is_null")
    eligible = keep_first_writes(log, ["log_id"]).where(is_on_lines(None) & is_due())
    intervals = eligible.select(
        *APPROACH_KEY,
        ceil_to_refresh_index("arrived_at").alias("start"),
        ceil_to_refresh_index("timetolive").alias("end"),
        struct(
            fetch_is_null,
            "timestamp_fetch",
            "log_id",
            "timetostation",
            "expectedarrival",
        ).alias("top"),
    )
    return upper_envelope(intervals, APPROACH_KEY).select(
        "top.log_id",
        from_epoch_seconds(col("start") * period_seconds).alias("first_refresh"),
        from_epoch_seconds((col("end") - 1) * period_seconds).alias("last_refresh"),
        *APPROACH_KEY,
        "top.timetostation",
        "top.timestamp_fetch",
        "top.expectedarrival",
    )
