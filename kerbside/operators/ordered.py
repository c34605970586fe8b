"""Window functions over groups too large for one task, including a globally ordered table.

Sampling identifies the oversized groups and the boundaries that range-partition them into blocks.
Windows run within each block in parallel. Cross-block state, such as the previous row or a running
sum, comes from a table with one summary per block. Other groups are not split, and if no group is
oversized, the plan is a plain window. Sampling only affects load balancing: results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    first,
    from_json,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from kerbside.session import checkpoint_with_total, prepare_lookup

# Limits on rows per block and blocks per table. The latter bounds the size of the sample and the summary table.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 50_000, 1_000_000
MAX_BLOCKS = 20_000
SAMPLES_PER_BLOCK = 20

_BLOCK, _PLACE = "_block", "_place"
_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Scan:
    """A window function whose partial results can be merged across blocks.

    ``slide`` evaluates it over a window of rows or block summaries, sorted descending if ``backwards``
    is set. ``summarise`` aggregates a block from its rows' values and positions. ``combine`` merges
    a row's block-local result with the carry-in from other blocks.
    """

    value: Column
    slide: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False

    def over(
        self, value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Evaluate the scan as a plain window function."""
        return self.slide(
            value,
            Window.partitionBy(*keys).orderBy(
                *map(desc if self.backwards else asc, order_by)
            ),
        )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _first_non_null(value: Column, position: Column) -> Column:
    return min_by(value, when(value.isNotNull(), position))


def _last_non_null(value: Column, position: Column) -> Column:
    return max_by(value, when(value.isNotNull(), position))


def _coalesce_carry_first(inside: Column, carried: Column) -> Column:
    return coalesce(carried, inside)


def previous(*columns: Column | str) -> Scan:
    """Get a struct of ``columns`` from the previous row (lag); null for a group's first row."""
    return Scan(
        struct(*columns),
        lambda value, window: lag(value).over(window),
        max_by,
        coalesce,
    )


def following(*columns: Column | str) -> Scan:
    """Get a struct of ``columns`` from the next row (lead); null for a group's last row."""
    return Scan(
        struct(*columns),
        lambda value, window: lead(value).over(window),
        min_by,
        coalesce,
    )


def first_before(column: Column) -> Scan:
    """Get the first non-null value in the preceding rows."""
    return Scan(
        column,
        lambda value, window: first(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        _first_non_null,
        _coalesce_carry_first,
    )


def last_before(column: Column) -> Scan:
    """Get the last non-null value in the preceding rows."""
    return Scan(
        column,
        lambda value, window: last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        _last_non_null,
        coalesce,
    )


def first_after(column: Column) -> Scan:
    """Get the first non-null value in the following rows."""
    return replace(last_before(column), summarise=_first_non_null, backwards=True)


def max_before(column: Column) -> Scan:
    """Get the maximum value in the preceding rows."""
    return Scan(
        column,
        lambda value, window: F.max(value).over(_preceding_frame(window)),
        lambda value, _: F.max(value),
        greatest,
    )


def sum_before(column: Column) -> Scan:
    """Sum over the preceding rows; 0 for a group's first row."""
    return Scan(
        column,
        lambda value, window: coalesce(
            F.sum(value).over(_preceding_frame(window)), lit(0)
        ),
        lambda value, _: F.sum(value),
        lambda inside, carried: inside + coalesce(carried, lit(0)),
    )


def sum_after(column: Column) -> Scan:
    """Sum over the following rows; 0 for a group's last row."""
    return replace(sum_before(column), backwards=True)


def group_sum(column: Column) -> Scan:
    """Sum over the whole group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Scan(
        column,
        lambda value, window: F.sum(value).over(window.rowsBetween(*unbounded_frame)),
        lambda value, _: F.sum(value),
        _coalesce_carry_first,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    _is_oversized: Column | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        save: bool = False,
    ) -> OrderedGroups:
        """Count ``rows`` and split oversized groups into blocks. With no ``keys``, all rows form one group.

        The input is read more than once. If it is expensive to compute, set ``save`` to checkpoint it first.
        """
        rows, total_rows = (
            checkpoint_with_total(rows, lit(1)) if save else (rows, rows.count())
        )
        group_hash = xxhash64(*keys) if keys else lit(0)
        keyed_df = rows.withColumn(
            _PLACE, struct(group_hash.alias("_group"), *order_by)
        )
        boundaries = _find_block_boundaries(
            keyed_df, total_rows, MIN_BLOCK_ROWS if keys else 1
        )
        if not boundaries:
            return cls(rows, tuple(keys), tuple(order_by))
        is_oversized = group_hash.isin(
            sorted({boundary.group for boundary in boundaries})
        )
        return cls(
            _assign_blocks(keyed_df, is_oversized, boundaries).drop(_PLACE),
            tuple(keys),
            tuple(order_by),
            is_oversized,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, including all scan columns added so far."""
        return self._rows.drop(_BLOCK)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows used by subsequent scans."""
        return replace(self, _rows=self._rows.where(condition))

    def scan(self, **scans: Scan) -> OrderedGroups:
        """Add one column per keyword argument. Independent scans are cheapest when passed in a single call."""
        is_split = self._is_oversized is not None
        keys = (*self.keys, _BLOCK) if is_split else self.keys
        rows = self._rows.withColumns(
            {
                name: scan.over(scan.value, keys, self.order)
                for name, scan in scans.items()
            }
        )
        return replace(self, _rows=self._stitch(rows, scans) if is_split else rows)

    def _stitch(self, rows: DataFrame, scans: dict[str, Scan]) -> DataFrame:
        """Merge block-local results with each block's carry-in. With no keys, one task sorts the block summaries."""
        summaries = (
            self._rows.where(self._is_oversized)
            .groupBy(*self.keys, _BLOCK)
            .agg(
                *(
                    scan.summarise(scan.value, struct(*self.order)).alias(name)
                    for name, scan in scans.items()
                )
            )
        )
        carry_in = struct(
            *(
                scan.over(col(name), self.keys, [_BLOCK]).alias(name)
                for name, scan in scans.items()
            )
        )
        block_key = struct(*self.keys, _BLOCK)
        carry_lookup = prepare_lookup(
            summaries.select(
                block_key.alias("_carried_into"), carry_in.alias("_carried")
            )
        )
        return (
            rows.join(carry_lookup, block_key == col("_carried_into"), "left")
            .withColumns(
                {
                    name: scan.combine(col(name), col("_carried")[name])
                    for name, scan in scans.items()
                }
            )
            .drop("_carried_into", "_carried")
        )


def _find_block_boundaries(
    keyed_df: DataFrame, total_rows: int, min_block_rows: int
) -> list[Row]:
    """Collect each boundary's ``group`` hash and JSON sort key (``place``); at most about ``MAX_BLOCKS`` rows.

    The target block size is a quarter of the rows per core, subject to the block size and count limits.
    """
    target_rows = total_rows / (
        4 * keyed_df.sparkSession.sparkContext.defaultParallelism
    )
    block_rows = math.ceil(
        max(min(target_rows, MAX_BLOCK_ROWS), total_rows / MAX_BLOCKS, min_block_rows)
    )
    if total_rows <= block_rows:
        return []
    samples_per_block = min(SAMPLES_PER_BLOCK, block_rows)
    group_hash = col(_PLACE)["_group"]
    return (
        keyed_df.select(_PLACE)
        .sample(samples_per_block / block_rows, seed=0)
        .withColumn(
            "rank", row_number().over(Window.partitionBy(group_hash).orderBy(_PLACE))
        )
        .where(col("rank") % samples_per_block == 0)
        .select(
            group_hash.alias("group"), to_json(_PLACE, _MICROSECONDS).alias("place")
        )
        .collect()
    )


def _assign_blocks(
    keyed_df: DataFrame, is_oversized: Column, boundaries: list[Row]
) -> DataFrame:
    """Assign block IDs in oversized groups, using binary search to count the boundaries at or before each row.

    The boundaries are embedded in the plan as literals, so the assignment is deterministic across task retries.
    """
    sort_key_type = keyed_df.schema[_PLACE].dataType.toNullable()
    boundaries_json = lit(f"[{','.join(boundary.place for boundary in boundaries)}]")
    sorted_boundaries = sort_array(
        from_json(boundaries_json, ArrayType(sort_key_type), _MICROSECONDS)
    )
    rows = keyed_df.withColumns(
        {_PLACE: col(_PLACE).cast(sort_key_type), _BLOCK: when(is_oversized, 0)}
    )
    for bit in reversed(range(len(boundaries).bit_length())):
        candidate_block = col(_BLOCK) + (1 << bit)
        reaches_boundary = get(sorted_boundaries, candidate_block - 1) <= col(_PLACE)
        rows = rows.withColumn(
            _BLOCK, when(reaches_boundary, candidate_block).otherwise(col(_BLOCK))
        )
    return rows
