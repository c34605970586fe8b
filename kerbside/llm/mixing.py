"""Interleave sources to match target weights with Pfair scheduling, using only DataFrame functions.

Each source is shuffled and split into blocks of a fixed number of documents or tokens. Block j of a source with
weight w is released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned to the released
block with the earliest deadline, which keeps every source less than one block from its target at all times.

With integer shares, the schedule is periodic with a period equal to their sum, so one period is computed and used
as a lookup table for all blocks. A period can be as long as the corpus, so it is split into segments that are
scheduled in parallel.

Sources with equal shares have the same releases and deadlines, so they are served round-robin from one *queue*.
Each slot only checks the head of each queue, and a period of n slots has fewer than sqrt(2n) queues.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_size,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    explode_outer,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    posexplode,
    posexplode_outer,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from kerbside.session import (
    checkpoint_dataframe,
    prepare_lookup,
    get_shuffle_partitions,
)

BLOCK_DOCS = 4
# Maximum denominator for fractional weights. The sum of integer shares is not limited.
WEIGHT_PARTS = 4096
# Slots per schedule segment, raised to the number of sources if that is larger.
STRETCH_SLOTS = 1024
# Appending copies the array, so a segment's blocks are accumulated in pages of this many slots.
PAGE_SLOTS = 128
# Each source's rows are numbered in hash-range buckets (``lane``) of at most roughly this many documents.
LANE_DOCS = 100_000

MIX_COLUMNS = ("weight", "block", "release", "deadline", "slot", "position", "in_mix")

_BLOCK_TYPE = (
    "struct<deadline: bigint, stream: int, turn: bigint, release: bigint, queue: int>"
)


@dataclass(frozen=True)
class Mixture:
    """Integer ``shares`` per source (None is the null source), plus one combined share for all ``others``."""

    shares: Mapping[str | None, int]
    others: int = 0

    def __post_init__(self) -> None:
        if min([self.others, *self.shares.values()]) < 0:
            raise ValueError("Shares must not be negative.")

    @property
    def period(self) -> int:
        """The number of slots after which the schedule repeats."""
        return sum(self.shares.values()) + self.others

    @classmethod
    def of_weights(
        cls, weights: Mapping[str | None, float], others: float = 0
    ) -> Mixture:
        """Convert weights, which need not sum to one, to the smallest proportional integer shares."""
        raw_weights = map(Fraction, (*weights.values(), others))
        rounded_weights = [
            weight.limit_denominator(WEIGHT_PARTS) or weight for weight in raw_weights
        ]
        proportions = [
            weight / (sum(rounded_weights) or 1) for weight in rounded_weights
        ]
        period = math.lcm(*(proportion.denominator for proportion in proportions))
        if period > WEIGHT_PARTS:
            raise ValueError(
                f"These need more than {WEIGHT_PARTS} parts; round the weights or give whole shares."
            )
        *shares, others_share = (int(proportion * period) for proportion in proportions)
        return cls(dict(zip(weights, shares, strict=True)), others_share)

    @classmethod
    def tempered(
        cls,
        docs: DataFrame,
        exponent: float = 0.5,
        block_size: int = BLOCK_DOCS,
        size: Column | str | None = None,
    ) -> Mixture:
        """Weight each source by its size raised to ``exponent``, capped at its available data.

        Large sources are downsampled and none is oversampled. A source's share is its target block count, so one
        period meets every target. Each source gets its own share, regardless of the number of sources.
        See :func:`mix_sources` for ``block_size`` and ``size``.
        """
        blocks = col("blocks")
        tempered = col("blocks") ** exponent
        by_source = docs.groupBy(col("source").cast("string"))
        source_units = by_source.agg(F.sum(_size_units(size)).alias("units"))
        source_sizes = checkpoint_dataframe(
            source_units.withColumn("blocks", ceil(col("units") / block_size))
        )
        total_blocks, total_tempered = source_sizes.agg(
            F.sum(blocks), F.sum(tempered)
        ).first()
        if not total_blocks:
            return cls({})
        target_blocks = least(
            blocks, ceil(F.round(tempered * (total_blocks / total_tempered), 6))
        )
        return cls(dict(source_sizes.select("source", target_blocks).collect()))


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    block_size: int = BLOCK_DOCS,
    seed: int = 0,
    size: Column | str | None = None,
) -> DataFrame:
    """Add ``MIX_COLUMNS`` to ``docs``, giving each row's position in a stream interleaved according to ``mixture``.

    ``block`` is the block index within the source; ``release``, ``deadline`` and ``slot`` describe that block.
    ``position`` is the document sort key. The mix ends at the first slot whose source is exhausted. Later rows keep
    their scheduled positions, but ``in_mix`` is false. A source's last block may be partial, leaving a gap in positions.

    Weights, positions and ``block_size`` are measured in documents, or in units of the ``size`` column, such as
    tokens. Documents are never split: each belongs to the block it starts in, so its source may run further ahead
    of its target by the overflow. A size that is null or less than 1 is treated as 1.

    Null is treated as a regular source. A source without a share gets weight 0 and null scheduling columns, and is
    excluded from the mix. Rows with duplicate or null ids get adjacent positions. Document text is not inspected.
    All rows and all other columns are preserved.
    """
    if block_size < 1:
        raise ValueError("A block needs a size of at least 1.")
    spark = docs.sparkSession
    payload = struct("*").dropFields(*MIX_COLUMNS)
    sources = sorted(
        (name for name, share in mixture.shares.items() if share),
        key=lambda name: (name is None, name),
    )
    shares = [*(mixture.shares[name] for name in sources), mixture.others]
    streams = broadcast(
        spark.tvf.posexplode(_array_literal(sources, "string")).toDF("stream", "name")
    )
    schedule = prepare_lookup(_build_period_schedule(spark, shares))

    n_buckets = max(
        math.ceil(docs.count() / LANE_DOCS), 4 * get_shuffle_partitions(spark)
    )
    bucketed = (
        docs.select(
            col("source").cast("string"),
            "doc_id",
            _size_units(size).alias("units"),
            payload.alias("row"),
        )
        .join(streams, col("source").eqNullSafe(col("name")), "left")
        .select(
            coalesce("stream", lit(len(sources))).alias("stream"),
            "doc_id",
            "units",
            "row",
        )
        .withColumn("draw", shiftrightunsigned(xxhash64("doc_id", lit(seed)), 1))
        .withColumn("lane", expr(f"draw div {2**63 // n_buckets}"))
    )
    bucket_sizes = checkpoint_dataframe(
        bucketed.groupBy("stream", "lane").agg(F.sum("units").alias("units"))
    )
    bucket_offset = F.sum("units").over(
        Window.partitionBy("stream").orderBy("lane")
    ) - col("units")
    bucket_window = Window.partitionBy("stream", "lane").orderBy(
        "draw", "doc_id", "units"
    )
    numbered = (
        bucketed.withColumn(
            "place",
            F.sum("units").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .join(
            prepare_lookup(
                bucket_sizes.select("stream", "lane", bucket_offset.alias("before"))
            ),
            ["stream", "lane"],
        )
        .withColumn("number", col("before") + col("place") - col("units"))
        .withColumn("block", expr(f"number div {block_size}"))
    )
    end_slot = _find_mix_end(bucket_sizes, schedule, shares, block_size)
    return _schedule_blocks(numbered, schedule, shares).select(
        "row.*",
        coalesce(col("share") / lit(max(mixture.period, 1)), lit(0.0)).alias("weight"),
        when(col("share").isNotNull(), col("block")).alias("block"),
        "release",
        "deadline",
        "slot",
        (col("slot") * block_size + col("number") % block_size).alias("position"),
        coalesce(col("slot") < end_slot, lit(False)).alias("in_mix"),
    )


def select_mixed_documents(
    docs: DataFrame,
    mixture: Mixture,
    block_size: int = BLOCK_DOCS,
    seed: int = 0,
    size: Column | str | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that are in the mix, sorted by position, with only their original columns."""
    wrapped = docs.select(
        "doc_id",
        "source",
        _size_units(size).alias("units"),
        struct("*").alias("document"),
    )
    scheduled = mix_sources(wrapped, mixture, block_size, seed, "units")
    return scheduled.where("in_mix").orderBy("position").select("document.*")


def _size_units(size: Column | str | None) -> Column:
    return lit(1) if size is None else greatest(size, lit(1)).cast("long")


def _array_literal(values: list, element_type: str) -> Column:
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _scale_exact(
    value: Column, multiplier: Column, divisor: Column, period: int, up: bool = False
) -> Column:
    """Compute ``value * multiplier / divisor``, rounding down unless ``up`` is set.

    The result is exact for operands as large as ``period``, and null if ``divisor`` is 0.
    """
    product = value.cast("long" if period < 2**31 else "decimal(19, 0)") * multiplier
    return call_function(
        "div", product + divisor - 1 if up else product, when(divisor > 0, divisor)
    )


def _group_streams_by_share(shares: list[int]) -> dict[int, list[int]]:
    """Map each non-zero share to its streams, in round-robin order."""
    queues = {}
    for stream, share in enumerate(shares):
        if share:
            queues.setdefault(share, []).append(stream)
    return queues


def _build_period_schedule(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Build the earliest-deadline-first schedule for one period.

    Returns ``release``, ``deadline`` and ``slot`` for each ``stream`` and ``turn`` (block index within the period).
    """
    period = sum(shares)
    queues = _group_streams_by_share(shares)
    length = max(STRETCH_SLOTS, len(shares))
    queue_shares = _array_literal([*queues], "bigint")
    queue_streams = _array_literal([*queues.values()], "array<int>")

    def peek_queue(served: Column, queue: Column) -> Column:
        """Return the next block in ``queue`` after ``served`` blocks have been scheduled."""
        share = get(queue_shares, queue)
        streams = get(queue_streams, queue)
        block_idx = call_function("div", served, array_size(streams))
        return struct(
            _scale_exact(block_idx + 1, lit(period), share, period, up=True).alias(
                "deadline"
            ),
            get(streams, (served % array_size(streams)).cast("int")).alias("stream"),
            block_idx.alias("turn"),
            _scale_exact(block_idx, lit(period), share, period).alias("release"),
            queue.alias("queue"),
        )

    def make_state(served: Column, scheduled: Column) -> Column:
        return struct(served.alias("served"), scheduled.alias("noted"))

    def append_block(page: Column, block: Column) -> Column:
        served = transform(
            page.served, lambda count, queue: count + (queue == block.queue).cast("int")
        )
        return make_state(served, array_append(page.noted, block))

    def fill_slot(page: Column, slot: Column) -> Column:
        """Assign ``slot`` to the released block with the earliest deadline."""
        released = F.filter(
            transform(page.served, peek_queue), lambda block: block.release <= slot
        )
        return aggregate(array(array_min(released)), page, append_block)

    def fill_page(segment: Column, first_slot: Column) -> Column:
        def append_page(page: Column) -> Column:
            return make_state(page.served, array_append(segment.noted, page.noted))

        slots = sequence(first_slot, least(first_slot + PAGE_SLOTS, end) - 1)
        return aggregate(
            slots,
            make_state(segment.served, _array_literal([], _BLOCK_TYPE)),
            fill_slot,
            append_page,
        )

    start = col("start")
    end = least(start + length, lit(period))
    no_pages = _array_literal([], f"array<{_BLOCK_TYPE}>")
    state = aggregate(
        sequence(start, end - 1, lit(PAGE_SLOTS)),
        make_state(col("served"), no_pages),
        fill_page,
    )
    return (
        _split_schedule(spark, queues, length)
        .select(start, posexplode_outer(flatten(state.noted)).alias("later", "block"))
        .select(
            "block.stream",
            "block.turn",
            (start + col("later")).alias("slot"),
            "block.release",
            "block.deadline",
        )
    )


def _split_schedule(
    spark: SparkSession, queues: dict[int, list[int]], length: int
) -> DataFrame:
    """Return the ``start`` of each ``length``-slot segment and the per-queue count of blocks ``served`` before it.

    At a segment start, each stream has at most one active block (released but not yet due). Which of these are still
    pending follows from the *backlog*: the number of blocks released before a slot minus the number of slots before
    it. No slot is idle, so the number of blocks pending since a release is bounded by the minimum backlog since then
    (the block's ``room``). Within that bound, the pending blocks are those with the latest deadlines.
    """
    period = sum(share * len(streams) for share, streams in queues.items())
    n_partitions = get_shuffle_partitions(spark)
    queue_specs = [
        {"share": share, "width": len(streams)} for share, streams in queues.items()
    ]
    queue_sizes = _array_literal(queue_specs, "struct<share: bigint, width: bigint>")
    queue_streams = _array_literal([*queues.values()], "array<int>")
    start = col("start")
    share = col("size.share")
    block_idx = col("turn")

    def count_released(slot: Column, size: Column) -> Column:
        return _scale_exact(slot, size.share, lit(period), period, up=True) * size.width

    def compute_backlog(slot: Column) -> Column:
        return aggregate(
            queue_sizes, -slot, lambda acc, size: acc + count_released(slot, size)
        )

    def get_active_blocks(state: Column) -> Column:
        def make_block(stream: Column) -> Column:
            return struct(
                state.deadline,
                stream,
                state.queue.alias("queue"),
                state.room.alias("room"),
            )

        return transform(get(queue_streams, state.queue), make_block)

    def defer_block(states: Column, block: Column) -> Column:
        """Mark ``block`` as pending if every queue with at least its ``room`` has ``spare`` capacity."""

        def update_state(state: Column) -> Column:
            served = state.served - (state.queue == block.queue).cast("int")
            return state.withField("served", served).withField(
                "spare", state.spare - (state.room >= block.room).cast("int")
            )

        can_defer = forall(
            states, lambda state: (state.room < block.room) | (state.spare > 0)
        )
        return when(can_defer, transform(states, update_state)).otherwise(states)

    first_slot = greatest(start - length + 1, lit(0))
    offset = greatest(
        _scale_exact(block_idx, lit(period), share, period) + 1 - first_slot, lit(0)
    ).cast("int")
    segment_min_backlog = array_min(F.slice("backlogs", offset + 1, length))
    min_backlog = coalesce(
        F.min("room").over(Window.partitionBy("queue", "turn").orderBy(start)), lit(0)
    )
    queue_state = struct(
        "queue",
        _scale_exact(block_idx + 1, lit(period), share, period, up=True).alias(
            "deadline"
        ),
        min_backlog.alias("room"),
        min_backlog.alias("spare"),
        count_released(start, col("size")).alias("served"),
    )
    blocks_by_deadline_desc = sort_array(
        flatten(transform("counts", get_active_blocks)), asc=False
    )
    served = aggregate(blocks_by_deadline_desc, col("counts"), defer_block).served
    return (
        spark.range(0, period, length, n_partitions)
        .toDF("start")
        .withColumn("backlogs", transform(sequence(first_slot, start), compute_backlog))
        .select(start, "backlogs", posexplode(queue_sizes).alias("queue", "size"))
        .withColumn("turn", _scale_exact(start, share, lit(period), period))
        .withColumn("room", segment_min_backlog)
        .select(start, queue_state.alias("counts"))
        .repartition(n_partitions, start)
        .groupBy(start)
        .agg(sort_array(collect_list("counts")).alias("counts"))
        # Use explode to stop the optimizer from inlining this expression and recomputing it at every reference.
        .select(start, explode_outer(array(served)).alias("served"))
    )


def _schedule_blocks(
    blocks: DataFrame, schedule: DataFrame, shares: list[int]
) -> DataFrame:
    """Add each block's ``share`` and its times from the one-period ``schedule``, offset by the elapsed periods."""
    period_idx = expr("block div share")
    return (
        blocks.withColumn(
            "share", nullifzero(get(_array_literal(shares, "bigint"), "stream"))
        )
        .withColumn("turn", col("block") % col("share"))
        .join(schedule, ["stream", "turn"], "left")
        .withColumns(
            {
                name: col(name) + period_idx * sum(shares)
                for name in ("release", "deadline", "slot")
            }
        )
    )


def _find_mix_end(
    bucket_sizes: DataFrame, schedule: DataFrame, shares: list[int], block_size: int
) -> int:
    """Return the first slot assigned to an exhausted stream."""
    sizes = bucket_sizes.select("stream", "units").union(
        schedule.select("stream", lit(0))
    )
    first_missing_blocks = sizes.groupBy("stream").agg(
        ceil(F.sum("units") / block_size).alias("block")
    )
    return (
        _schedule_blocks(first_missing_blocks, schedule, shares)
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
