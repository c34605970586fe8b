"""Read and write the board as CSV files partitioned by bus line."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.feed.board import LABELS, format_for_display
from kerbside.model import FIELDS

# RFC 4180 quoting. Null is written as an empty field and an empty string as "".
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_board(board_df: DataFrame, path: str) -> None:
    """Write ``board_df`` with display labels as headers to ``path``, which must not already exist."""
    display_df = format_for_display(board_df).withColumn(
        "line", col(LABELS["linename"])
    )
    display_df.write.partitionBy("line").options(**CSV_FORMAT).csv(path)


def read_board(spark: SparkSession, path: str) -> DataFrame:
    """Read a board written by :func:`write_board`, preserving its values exactly."""
    column_types = {field.column: field.type for field in FIELDS}
    schema = ", ".join(
        f"`{label}` {column_types[column]}" for column, label in LABELS.items()
    )
    # The reader converts any string equal to nullValue to null, so use a sentinel that will not occur in the data.
    options = {
        **CSV_FORMAT,
        "nullValue": uuid.uuid4().hex,
        "multiLine": "true",
        "recursiveFileLookup": "true",
    }
    return spark.read.schema(schema).options(**options).csv(path)
