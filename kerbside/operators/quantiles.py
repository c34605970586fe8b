"""Exact quantiles per group, without collecting or sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from kerbside.operators.ordered import OrderedGroups, group_sum, sum_before


def group_distributions(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_cols: str
) -> GroupedData:
    """Group ``df`` by ``keys`` for aggregation with :func:`quantile` and other aggregate functions.

    Rows with the same ``value_col`` and ``extra_cols`` are pre-aggregated before the shuffle, so other
    aggregates must weight each row by its ``count``.
    """
    counts = df.groupBy(*keys, value_col, *extra_cols).count()
    weight = when(col(value_col).isNotNull(), col("count"))
    ordered_groups = OrderedGroups.of(counts, keys, [value_col, *extra_cols], save=True)
    return ordered_groups.scan(
        _below=sum_before(weight), _total=group_sum(weight)
    ).rows.groupBy(*keys)


def quantile(value_col: str, percent: int) -> Column:
    """Return the value at rank ``ceil(percent * n / 100)`` of a :func:`group_distributions` group's n non-null values."""
    reaches_rank = (col("_below") + col("count")) * 100 >= col("_total") * percent
    return F.min(when(reaches_rank, col(value_col)))


def weighted_sum(amount: Column) -> Column:
    """Sum ``amount`` over the original rows of a :func:`group_distributions` group; 0 if all values are null."""
    return coalesce(F.sum(amount * col("count")), lit(0))
