"""The order of the messages in a log.

Without a ``log_partition`` a message's offset orders it in the whole log. With one, offsets only count within
the partition, so messages are ordered by their arrival, then by partition and offset.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def log_order(offset: str = "msg_offset") -> list[Column]:
    """What sorts the messages of one log, whose offset is in the column ``offset``."""
    partition = col("log_partition")
    return [
        when(partition.isNotNull(), col("arrived_at")),
        partition,
        col(offset),
        col("element_index"),
    ]


def sort_by_log_order(messages: DataFrame) -> DataFrame:
    """``messages`` sorted, so that each partition, and each file written from it, is one stretch of the log.

    That also gives all cores a share of a batch, whose few files hold far more JSON than a few tasks should parse.
    """
    return messages.orderBy(*log_order())
