"""Filters that enable file pruning when scanning a long history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.model import TIME


def build_time_range_filter(
    df: DataFrame, time_col: str, *, open_ended: bool = False
) -> Column:
    """Build a filter for ``time_col`` between its min and max in ``df``. ``open_ended`` omits the upper bound.

    The bounds are computed eagerly and embedded as literals, since only literals are pushed down to a scan.
    """
    min_time, max_time = df.agg(
        F.min(time_col).cast("string"), F.max(time_col).cast("string")
    ).first()
    lower_bound_filter = col(time_col) >= lit(min_time).cast(TIME)
    return (
        lower_bound_filter
        if open_ended
        else lower_bound_filter & (col(time_col) <= lit(max_time).cast(TIME))
    )
