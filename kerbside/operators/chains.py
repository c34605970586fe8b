"""Greedy chain selection: select each key's first row, then repeatedly the first row at or after its ``free_at``.

Each selection depends on the previous one, so a window function cannot express it. Rows must have non-null
keys and be unique by key and time. ``free_at`` must be later than the row's time, or null to end the chain.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    element_at,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from kerbside.operators.ordered import OrderedGroups, first_after
from kerbside.session import checkpoint_dataframe, checkpoint_with_total, prepare_lookup

# Maximum rows per key to collect into one array. The fold copies its accumulator for every selected row.
FOLD_ROWS = 2_000


def select_chain_rows(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    free_at: str,
    max_key_rows: float = math.inf,
) -> DataFrame:
    """Return the rows in each key's chain. Keys with up to ``FOLD_ROWS`` rows take one pass; larger ones use joins.

    Pass a known upper bound as ``max_key_rows`` to skip the per-key count when it is at most ``FOLD_ROWS``.
    """
    if max_key_rows <= FOLD_ROWS:
        return _select_by_array_fold(rows, keys, time, free_at)
    rows = checkpoint_dataframe(rows)
    hot_keys = prepare_lookup(
        rows.groupBy(*keys).count().where(col("count") > FOLD_ROWS).select(*keys)
    )
    if hot_keys.isEmpty():
        return _select_by_array_fold(rows, keys, time, free_at)
    regular_df = rows.join(hot_keys, list(keys), "anti")
    hot_df = rows.join(hot_keys, list(keys), "semi")
    selected = _select_times_by_pointer_doubling(
        hot_df.select(*keys, col(time).alias("at"), col(free_at).alias("free_at")), keys
    )
    selected_hot_df = hot_df.join(
        selected.withColumnRenamed("at", time), [*keys, time], "semi"
    )
    return (
        _select_by_array_fold(regular_df, keys, time, free_at)
        .unionByName(selected_hot_df)
        .select(rows.columns)
    )


def _select_by_array_fold(
    rows: DataFrame, keys: Sequence[str], time: str, free_at: str
) -> DataFrame:
    """Select each key's chain by folding over a sorted array of its rows."""
    other_columns = [column for column in rows.columns if column not in (*keys, time)]

    def extend_chain(acc: Column, row: Column) -> Column:
        return when(
            row[time] >= element_at(acc, -1)[free_at], concat(acc, array(row))
        ).otherwise(acc)

    return (
        rows.groupBy(*keys)
        .agg(sort_array(collect_list(struct(time, *other_columns))).alias("_rows"))
        .select(*keys, inline(aggregate("_rows", F.slice("_rows", 1, 1), extend_chain)))
        .select(rows.columns)
    )


def _select_times_by_pointer_doubling(
    rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Traverse the chains by pointer doubling: selecting n rows takes log2(n) fully parallel iterations."""
    node_key = [*keys, "at"]
    selected, count = checkpoint_with_total(
        rows.groupBy(*keys).agg(F.min("at").alias("at")), lit(1)
    )
    pointers = checkpoint_dataframe(_find_successors(rows, keys))
    while True:
        reached = pointers.join(selected, node_key, "semi").select(
            *keys, col("to").alias("at")
        )
        selected, new_count = checkpoint_with_total(
            selected.union(reached).distinct(), lit(1)
        )
        if new_count == count:
            return selected
        count = new_count
        first_hops = pointers.select(
            *keys, col("at").alias("from"), col("to").alias("at")
        )
        pointers = checkpoint_dataframe(
            first_hops.join(pointers, node_key).select(
                *keys, col("from").alias("at"), "to"
            )
        )


def _find_successors(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map each row's time (``at``) to the time of the row that would be selected next (``to``)."""
    events = array(
        struct(col("at").alias("moment"), lit(True).alias("is_offer")),
        struct(col("free_at").alias("moment"), lit(False).alias("is_offer")),
    )
    timeline = rows.select(*keys, "at", inline(events)).dropna(subset=["moment"])
    return (
        OrderedGroups.of(timeline, keys, ["moment", "is_offer", "at"])
        .scan(to=first_after(when(col("is_offer"), col("at"))))
        .rows.where(~col("is_offer") & col("to").isNotNull())
        .select(*keys, "at", "to")
    )
