"""The arrivals table, which stores the predictions used to build the board."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kerbside.model import PREDICTION_COLUMNS, PREDICTION_SCHEMA, TIME, UNIQUE_KEY
from kerbside.session import prepare_lookup
from kerbside.sources.batch_log import Batch
from kerbside.sources.snapshots import TableLayout, SnapshotTable

# The expected arrival is part of the unique key, so rows can only conflict within one date partition.
ARRIVALS_LAYOUT = TableLayout(
    "origin string, log_partition int, source_id bigint, element_index int, arrived_at timestamp_ntz, "
    f"{PREDICTION_SCHEMA}",
    day_of="expectedarrival",
    day_name="arrival_date",
)

# Values of the origin column: a row comes from an imported copy of the table or from a message.
STORED, MESSAGE = "stored", "message"

ROW_ID_COLUMNS = ("origin", "log_partition", "source_id", "element_index")

# Imported rows have a null arrived_at, so they sort first.
INSERTION_ORDER = ("arrived_at", "log_partition", "source_id", "element_index")


def open_arrivals_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the arrivals table at ``path``. It is empty if nothing has been written there."""
    return SnapshotTable(spark, path, ARRIVALS_LAYOUT)


def rows_from_stored(stored_df: DataFrame) -> DataFrame:
    """Map stored predictions with a ``row_id`` to the arrivals table schema."""
    return stored_df.select(
        lit(STORED).alias("origin"),
        lit(None).cast("int").alias("log_partition"),
        col("row_id").alias("source_id"),
        lit(None).cast("int").alias("element_index"),
        lit(None).cast(TIME).alias("arrived_at"),
        *PREDICTION_COLUMNS,
    )


def rows_from_messages(predictions_df: DataFrame) -> DataFrame:
    """Map predictions with their message's partition and offset to the arrivals table schema."""
    return predictions_df.select(
        lit(MESSAGE).alias("origin"),
        "log_partition",
        col("msg_offset").alias("source_id"),
        "element_index",
        "arrived_at",
        *PREDICTION_COLUMNS,
    )


def find_conflicting_rows(
    table: SnapshotTable, incoming_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Return the rows of ``table`` that share a unique key with ``incoming_df``.

    Any ``agg_exprs`` are computed per key over the incoming rows and added to the result. The scan is pruned to
    the incoming expected arrival times, and a small key set is broadcast to avoid shuffling the table.
    """
    keyed_df = incoming_df.dropna(subset=UNIQUE_KEY)
    keys_df = (
        keyed_df.groupBy(*UNIQUE_KEY).agg(*agg_exprs)
        if agg_exprs
        else keyed_df.select(*UNIQUE_KEY).distinct()
    )
    if table.snapshot().folders:
        keys_df = prepare_lookup(keys_df)
    return table.read_near(keys_df).join(keys_df, list(UNIQUE_KEY))


def seed(table: SnapshotTable, df: DataFrame) -> None:
    """Load a table's initial rows. Subsequent calls for the same table are no-ops."""
    table.append(df, Batch("seed", 0))
