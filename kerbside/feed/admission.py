"""Deduplicate predictions on the arrivals table's unique key.

As with a SQL unique constraint, a row with a null in its key never conflicts with another row.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kerbside.feed.expiry import swept_at
from kerbside.functions.clock import slot_start
from kerbside.model import LOCAL_ZONE, SWEEP_INTERVAL_SECONDS, UNIQUE_KEY
from kerbside.operators.chains import select_chain_rows
from kerbside.operators.picks import Columns, first_per_key

# The unique key with its timestamp first. Logs are nearly in that order already, which halves the sort cost.
KEY_BY_TIME = tuple(reversed(UNIQUE_KEY))


def has_complete_key() -> Column:
    """Return whether all unique key columns are non-null."""
    return reduce(and_, (col(column).isNotNull() for column in UNIQUE_KEY))


def deduplicate_by_key(
    df: DataFrame, id_columns: Columns, order_by: Columns
) -> DataFrame:
    """Keep the first row per unique key by ``order_by``, and every row with a null in its key.

    Null-key rows are also grouped by ``id_columns``, which avoids skew and deduplicates a row that
    is delivered twice.
    """
    fallback_key = [
        when(~has_complete_key(), col(column) if isinstance(column, str) else column)
        for column in id_columns
    ]
    return first_per_key(df, [*KEY_BY_TIME, *fallback_key], order_by)


def keep_first_writes(df: DataFrame, position_columns: Sequence[str]) -> DataFrame:
    """Keep the first write per key, ordered by ``position_columns``, even if later rows are fresher."""
    return deduplicate_by_key(df, position_columns, position_columns)


def select_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, position_columns: Columns
) -> DataFrame:
    """Return the incoming rows to insert into a table containing ``existing_df``, using first-write-wins.

    Existing keys are unioned in and take priority in deduplication. A join would send all null keys to one task.
    """
    existing_keys_df = existing_df.where(has_complete_key()).select(
        *UNIQUE_KEY, lit(False).alias("_is_offered")
    )
    combined_df = incoming_df.withColumn("_is_offered", lit(True)).unionByName(
        existing_keys_df, allowMissingColumns=True
    )
    return (
        deduplicate_by_key(
            combined_df, position_columns, ["_is_offered", *position_columns]
        )
        .where("_is_offered")
        .drop("_is_offered")
    )


def select_incremental_inserts(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    position_columns: Sequence[str],
    span: timedelta,
) -> DataFrame:
    """Apply :func:`select_inserts_with_expiry` to rows arriving within ``span``, given the table's existing rows."""
    combined_df = incoming_df.withColumn("_is_new", lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    return (
        select_inserts_with_expiry(combined_df, position_columns, span=span)
        .where("_is_new")
        .drop("_is_new")
    )


def select_inserts_with_expiry(
    df: DataFrame,
    position_columns: Sequence[str],
    period_seconds: int = SWEEP_INTERVAL_SECONDS,
    time_zone: str = LOCAL_ZONE,
    span: timedelta | None = None,
) -> DataFrame:
    """Return every row that a table with periodic expiry sweeps would insert, with its deletion time ``swept_at``.

    Rows are ordered by ``arrived_at``, then ``position_columns``. A deleted key can be reinserted from the
    sweep time onward. Only the first row per key between two sweeps is eligible, so at most one row per
    key and period reaches the chaining step, regardless of the number of duplicates.
    To avoid a scan, pass the ``span`` within which all rows except the first of each key arrived.
    """
    expiry_columns = {"swept_at": swept_at(period_seconds, time_zone)}
    keyed_df = df.where(has_complete_key()).withColumn(
        "_period", slot_start("arrived_at", period_seconds)
    )
    candidates_df = first_per_key(
        keyed_df, [*KEY_BY_TIME, "_period"], ["arrived_at", *position_columns]
    ).drop("_period")
    if span is None:
        span = (
            df.agg(F.max("arrived_at") - F.min("arrived_at")).first()[0] or timedelta()
        )
    max_periods = span.total_seconds() // period_seconds + 3
    inserts_df = select_chain_rows(
        candidates_df.withColumns(expiry_columns),
        KEY_BY_TIME,
        "arrived_at",
        "swept_at",
        max_periods,
    )
    return inserts_df.unionByName(
        df.where(~has_complete_key()).withColumns(expiry_columns)
    )
