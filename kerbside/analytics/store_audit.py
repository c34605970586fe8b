"""Audits of the arrivals table: missing keys, ignored updates and table size over time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from kerbside.feed.admission import (
    KEY_BY_TIME,
    select_inserts_with_expiry,
    has_complete_key,
)
from kerbside.feed.board import is_due
from kerbside.feed.expiry import is_expired
from kerbside.feed.validation import get_valid_predictions, decode
from kerbside.functions.clock import seconds, slot_start, time_literal
from kerbside.model import PREDICTION_COLUMNS, SWEEP_INTERVAL_SECONDS, UNIQUE_KEY
from kerbside.operators.ordered import (
    OrderedGroups,
    first_before,
    max_before,
    sum_before,
)


def reconcile(
    messages_df: DataFrame, stored_df: DataFrame, snapshot_at: datetime
) -> DataFrame:
    """Classify each key in the clean log up to ``snapshot_at`` as stored, expired (possibly swept) or missing."""
    predictions_df = get_valid_predictions(
        decode(messages_df.where(col("arrived_at") <= time_literal(snapshot_at)))
    ).where(has_complete_key())
    log_keys_df = predictions_df.groupBy(*UNIQUE_KEY).agg(
        F.min("msg_offset").alias("msg_offset"),
        min_by("timetolive", "msg_offset").alias("timetolive"),
        count("*").alias("messages"),
    )
    stored_keys_df = stored_df.select(
        *UNIQUE_KEY, lit(True).alias("is_stored")
    ).distinct()
    status = (
        when(col("is_stored"), "stored")
        .when(is_expired(snapshot_at, "UTC"), "expired")
        .otherwise("missing")
    )
    joined_df = log_keys_df.join(stored_keys_df, list(UNIQUE_KEY), "left")
    return joined_df.select(
        "msg_offset", *UNIQUE_KEY, status.alias("status"), "messages"
    )


def ignored_updates(log_df: DataFrame) -> DataFrame:
    """Count, per line, the rows that first-write-wins discards and the due vehicles it keeps off the board.

    A key is attributed to the line of its first write. It counts as hidden if its first due row was ignored.
    """
    current_values = struct(
        *(column for column in PREDICTION_COLUMNS if column not in UNIQUE_KEY)
    )
    first_values = col("kept")
    writes_by_key = OrderedGroups.of(
        log_df.where(has_complete_key()), KEY_BY_TIME, ["log_id"]
    )
    comparison_df = writes_by_key.scan(
        kept=first_before(current_values), was_due=max_before(is_due().eqNullSafe(True))
    ).rows
    is_ignored = first_values.isNotNull()
    return comparison_df.groupBy(
        coalesce(first_values, current_values)["linename"].alias("linename")
    ).agg(
        count_if(~is_ignored).alias("kept_rows"),
        count_if(is_ignored).alias("ignored_rows"),
        count_if(first_values == current_values).alias("exact_repeats"),
        count_if(
            is_ignored & ~first_values["timetostation"].eqNullSafe(col("timetostation"))
        ).alias("changed_minutes"),
        count_if(is_ignored & is_due() & ~col("was_due")).alias("hidden_keys"),
    )


def compute_table_size_per_sweep(
    log_df: DataFrame, period_seconds: int = SWEEP_INTERVAL_SECONDS
) -> DataFrame:
    """Count the rows inserted before, deleted by and remaining after each sweep that has inserts or deletes."""
    incoming_df = log_df.select("log_id", "arrived_at", *UNIQUE_KEY, "timetolive")
    next_sweep = slot_start("arrived_at", period_seconds) + seconds(period_seconds)
    events = array(
        struct(next_sweep.alias("sweep_at"), lit(True).alias("is_insert")),
        struct(col("swept_at").alias("sweep_at"), lit(False).alias("is_insert")),
    )
    sweeps_df = (
        select_inserts_with_expiry(incoming_df, ["log_id"], period_seconds)
        .select(events.alias("events"))
        .select(inline("events"))
        .dropna()
        .groupBy("sweep_at")
        .agg(
            count_if("is_insert").alias("inserted_rows"),
            count_if(~col("is_insert")).alias("deleted_rows"),
        )
    )
    net_change = col("inserted_rows") - col("deleted_rows")
    running_totals_df = (
        OrderedGroups.of(sweeps_df, [], ["sweep_at"], save=True)
        .scan(size_before=sum_before(net_change))
        .rows
    )
    return running_totals_df.select(
        *sweeps_df.columns, (col("size_before") + net_change).alias("remaining_rows")
    )
