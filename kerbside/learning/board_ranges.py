"""Add model-corrected arrival times and prediction intervals to the board."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_add

from kerbside.analytics.board_history import (
    ALL_LINES,
    filter_arrived_by,
    get_board_rows_as_of,
)
from kerbside.feed.board import BoardRules, format_board
from kerbside.functions.clock import to_local
from kerbside.learning.arrival_error import (
    ErrorIntervalModel,
    build_prediction_features,
)
from kerbside.session import checkpoint_dataframe

# Maps each output time column to the column holding its offset from the expected arrival.
CORRECTED_TIMES = {
    "earliest_arrival": "low_seconds",
    "likely_arrival": "predicted_seconds",
    "latest_arrival": "high_seconds",
}


def board_with_ranges(
    log: DataFrame,
    as_of: datetime,
    model: ErrorIntervalModel,
    rules: BoardRules = ALL_LINES,
) -> DataFrame:
    """Return the board at ``as_of`` with each vehicle's corrected arrival and 80% prediction interval in local time.

    The added columns are null if the vehicle is under a minute away or its prediction is incomplete.
    """

    def apply_offset(offset_col: str) -> Column:
        return to_local(
            timestamp_add("SECOND", F.round(offset_col).cast("long"), "expectedarrival")
        )

    board_df = checkpoint_dataframe(get_board_rows_as_of(log, as_of, rules))
    estimates = model.predict(
        build_prediction_features(filter_arrived_by(log, as_of), only=board_df)
    )
    with_estimates = board_df.join(
        estimates.select("log_id", *CORRECTED_TIMES.values()), "log_id", "left"
    )
    time_cols = {
        name: apply_offset(offset_col) for name, offset_col in CORRECTED_TIMES.items()
    }
    return format_board(with_estimates.withColumns(time_cols), "log_id", *time_cols)
