"""Validate poll responses and convert them to raw messages."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, btrim, col, lit, octet_length, when

from kerbside.functions.json_text import (
    WHITE_SPACE,
    parse_json_elements,
    starts_with_token,
)
from kerbside.operators.projection import with_column_no_pushdown

# Sentinel payload for a failed fetch in the raw log.
FAILED_FETCH = "null"


def was_answered() -> Column:
    """Return whether a poll received a response without an HTTP error status. Never null."""
    return col("http_status").isNotNull() & ~col("http_status").between(400, 599)


def body_bytes() -> Column:
    """Return the size of the response body in bytes."""
    return octet_length("response_body").cast("long")


def merge_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union the responses of batch or streaming feeds, tagging each with its ``feed`` name. Duplicates are kept."""
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("feed", lit(name)) for name, df in feeds.items()),
    )


def with_outcome(polls: DataFrame) -> DataFrame:
    """Add a ``failed`` flag and, for responses that are JSON arrays, an ``element_count``.

    A poll fails if it has no response, an HTTP error status, or a body that isn't valid JSON.
    """
    body = col("response_body")
    value_count = col("_values")
    return (
        with_column_no_pushdown(
            polls,
            "_values",
            when(was_answered(), array_size(parse_json_elements(body))),
        )
        .withColumns(
            {
                "failed": value_count.isNull(),
                "element_count": when(starts_with_token(body, "["), value_count),
            }
        )
        .drop("_values")
    )


def to_raw_messages(
    polls: DataFrame, arrival_column: str = "requested_at"
) -> DataFrame:
    """Build one message per poll, with the response body as its payload, or JSON null if the poll failed.

    All messages share one log partition, so they are ordered by ``arrival_column``. The poll ID is the offset.
    """
    is_null = col("failed") | (btrim("response_body", lit(WHITE_SPACE)) == FAILED_FETCH)
    return with_outcome(polls).select(
        lit(0).alias("log_partition"),
        col("poll_id").alias("msg_offset"),
        col(arrival_column).alias("arrived_at"),
        when(is_null, FAILED_FETCH)
        .otherwise(col("response_body"))
        .cast("binary")
        .alias("payload"),
        "linename",
        "requested_at",
        body_bytes().alias("body_bytes"),
        "failed",
        "element_count",
    )
