"""Top-N selection per key, and semi-join and anti-join filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, struct

from kerbside.session import prepare_lookup

Columns = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a 1-based row number in ``rank_col``.

    Spark applies the limit on both sides of the shuffle (``WindowGroupLimit``), so each map task
    sends at most ``n`` rows per key and a hot key costs no more than any other.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys are grouped like any other value."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def among(df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Semi-join ``df`` to ``other_df`` on ``join_keys``, which must be non-null. A small ``other_df`` is broadcast."""
    return df.join(
        prepare_lookup(other_df.select(*join_keys).distinct()), list(join_keys), "semi"
    )


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` with no match in ``other_df`` on ``join_keys``, treating nulls as equal."""
    return df.join(
        other_df.select(struct(*join_keys).alias("_other")),
        struct(*join_keys) == col("_other"),
        "anti",
    )
