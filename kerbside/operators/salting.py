"""Salted joins between skewed data and a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from kerbside.session import (
    BROADCAST_BYTES,
    checkpoint_dataframe,
    checkpoint_with_size,
    prepare_lookup,
)

ROWS_PER_PART = 50_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    row_count_col: str,
) -> DataFrame:
    """Inner-join ``rows`` to ``lookup``, salting hot keys by ``row_id`` to distribute them across tasks.

    ``row_count_col`` in ``lookup`` holds the approximate row count per key. Only the lookup rows of hot keys
    are replicated, once per salt bucket. ``lookup`` is read twice, so it should be checkpointed.
    """
    num_buckets = ceil(col(row_count_col) / ROWS_PER_PART)
    hot_keys = prepare_lookup(
        lookup.where(num_buckets > 1).select(*keys, num_buckets.alias("_parts"))
    )
    salt = pmod(xxhash64(row_id), coalesce("_parts", lit(1)))
    salted = rows.join(hot_keys, list(keys), "left").withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"]).drop("_salt", "_parts")


@dataclass(frozen=True)
class SkewSafeLookup:
    """A checkpointed lookup table of known size, unique on ``keys``, for joins in which any key may be hot."""

    table: DataFrame
    keys: tuple[str, ...]
    size: int

    @classmethod
    def of(cls, table: DataFrame, *keys: str) -> SkewSafeLookup:
        """Checkpoint ``table`` and record its size."""
        checkpointed, size_bytes = checkpoint_with_size(table)
        return cls(checkpointed, keys, size_bytes)

    def join(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Left-join ``rows`` to the lookup table. ``columns`` names the join keys in ``rows`` and defaults to ``keys``.

        The table is broadcast if it is small enough. Otherwise rows are counted per key and hot keys are salted.
        """
        join_keys = list(columns or self.keys)
        table = self.table.withColumnsRenamed(
            dict(zip(self.keys, join_keys, strict=True))
        )
        if self.size <= BROADCAST_BYTES:
            return rows.join(broadcast(table), join_keys, "left")
        # Struct equality is null-safe, so null keys are counted and salted like any other.
        rows = checkpoint_dataframe(
            rows.withColumns(
                {"_key": struct(*join_keys), "_row": monotonically_increasing_id()}
            )
        )
        bucket_counts = rows.groupBy("_key").agg(
            ceil(count("*") / ROWS_PER_PART).alias("_parts")
        )
        hot_keys = prepare_lookup(bucket_counts.where(col("_parts") > 1))
        num_buckets = coalesce("_parts", lit(1))
        salted = rows.join(hot_keys, "_key", "left").withColumn(
            "_salt", pmod(xxhash64("_row"), num_buckets)
        )
        replicated_lookup = (
            table.withColumn("_key", struct(*join_keys))
            .join(hot_keys, "_key", "left")
            .withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
        )
        return salted.join(replicated_lookup, [*join_keys, "_salt"], "left").drop(
            "_key", "_row", "_parts", "_salt"
        )
