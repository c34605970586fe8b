"""Compute the upper envelope of overlapping intervals: the maximum value at each point.

Intervals can span years, so they can't be exploded into points, and a hot key's intervals can't be
collected in one task. They are decomposed in base 256 instead: at level n a unit is 256^n points and
a page is 256 units. At each level, the whole units of an interval that the next level doesn't cover
fall in at most two pages. An envelope is computed per page, and the page envelopes are then merged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_union,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    length,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
)

from kerbside.operators.picks import first_per_key

PAGE_BITS = 8
LEVELS = 5


def upper_envelope(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's contiguous segments (start, end, top), where ``top`` is the maximum over covering intervals.

    ``intervals`` has the same columns. Points are integers between -2^40 and 2^40, and ``end`` is exclusive.
    Each step's rows per key are bounded by the number of distinct endpoints, or endpoint pairs within a page.
    """
    segments = first_per_key(
        _pieces(intervals, keys), [*keys, "level", "start", "end"], [desc("top")]
    )
    pages = segments.groupBy(*keys, "level", "page").agg(
        collect_list(struct("start", "end", "top")).alias("pieces")
    )
    page_envelopes = pages.select(*keys, "level", inline(_page_envelope(col("pieces"))))

    window = Window.partitionBy(*keys).orderBy("point")
    latest_steps = [
        F.max(when(col("level") == level, struct("point", "top")))
        for level in range(LEVELS)
    ]
    merged = page_envelopes.withColumn(
        "top", greatest(*(step.over(window)["top"] for step in latest_steps))
    )
    changes = merged.withColumn("was", lag("top").over(window)).where(
        ~col("top").eqNullSafe(col("was"))
    )
    envelope = changes.select(
        *keys,
        col("point").alias("start"),
        lead("point").over(window).alias("end"),
        "top"
    )
    return envelope.where(col("top").isNotNull())


def _pieces(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split each interval into the unit-aligned segments it covers in its first and last page at each level."""
    start = col("start")
    end = col("end")
    level = col("level")
    max_level = least(
        ((length(F.bin(end - start)) - 1) / PAGE_BITS).cast("int"), lit(LEVELS - 1)
    )
    unit_size, page_size = (
        F.pow(lit(2), PAGE_BITS * n).cast("long") for n in (level, level + 1)
    )
    aligned = (
        intervals.where(start < end)
        .withColumn("level", explode(sequence(lit(0), max_level)))
        .withColumns(
            {"start": start + pmod(-start, unit_size), "end": _floor_to(end, unit_size)}
        )
        .where(start < end)
    )
    head = struct(
        start.alias("start"),
        least(end, _floor_to(start, page_size) + page_size).alias("end"),
    )
    tail = struct(
        greatest(start, _floor_to(end - 1, page_size)).alias("start"), end.alias("end")
    )
    segments = when(head == tail, array(head)).otherwise(array(head, tail))
    return aligned.select(*keys, "level", "top", inline(segments)).withColumn(
        "page", _floor_to(start, page_size)
    )


def _floor_to(point: Column, step: Column) -> Column:
    return point - pmod(point, step)


def _page_envelope(segments: Column) -> Column:
    """Return the maximum ``top`` in effect from each ``point`` where one of a page's segments starts or ends."""

    def envelope_at(point: Column) -> Column:
        covering = F.filter(
            segments,
            lambda segment: (segment["start"] <= point) & (point < segment["end"]),
        )
        return struct(point.alias("point"), array_max(covering["top"]).alias("top"))

    return transform(array_union(segments["start"], segments["end"]), envelope_at)
