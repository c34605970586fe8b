"""Helpers for building small test DataFrames. All vehicles, stations and messages are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.model import FIELDS
from kerbside.plans.moments import NOON
from kerbside.sources.capture import HISTORY_SCHEMA, STORED_SCHEMA
from kerbside.sources.logs import MESSAGE_SCHEMA


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after noon."""
    return NOON + timedelta(seconds=seconds)


def make_prediction(**fields: object) -> dict:
    """Build a prediction that appears on the board at noon by default. ``fields`` override the defaults."""
    defaults = {
        "arrived_at": at(0),
        "vehicleid": "V1",
        "linename": "25",
        "stationname": "Alder Road",
        "destinationname": "Yew Green",
        "timetostation": 2,
        "expectedarrival": at(120),
        "timestamp_fetch": at(0),
        "towards": "Birch Hill",
        "timetolive": at(150),
    }
    return defaults | fields


def as_json(row: dict, **members: object) -> dict:
    """Convert a prediction to a dict keyed by JSON field name, with timestamps as ISO 8601 strings."""
    values = {field.json_name: row[field.column] for field in FIELDS}
    timestamps = {
        name: f"{value.isoformat()}Z"
        for name, value in values.items()
        if isinstance(value, datetime)
    }
    return values | timestamps | members


def message(offset: int, payload: object, arrived_at: datetime = NOON) -> dict:
    """Build a log message. Payloads other than str, bytes and None are serialized as JSON."""
    serialized = (
        payload if isinstance(payload, str | bytes | None) else json.dumps(payload)
    )
    encoded = serialized.encode() if isinstance(serialized, str) else serialized
    return {"msg_offset": offset, "arrived_at": arrived_at, "payload": encoded}


def poll(poll_id: int, body: str | None = "[]", **fields: object) -> dict:
    """Build a poll response record, defaulting to a successful response for line 25."""
    defaults = {
        "linename": "25",
        "requested_at": at(30 * poll_id),
        "elapsed_ms": 100,
        "http_status": 200,
    }
    return {"poll_id": poll_id, "response_body": body} | defaults | fields


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from dicts or tuples. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def history(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a prediction history DataFrame with ``log_id`` starting at 1."""
    return create_df(
        spark,
        ({"log_id": log_id} | row for log_id, row in enumerate(rows, 1)),
        HISTORY_SCHEMA,
    )


def stored(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of stored predictions with ``row_id`` starting at 1."""
    return create_df(
        spark,
        ({"row_id": row_id} | row for row_id, row in enumerate(rows, 1)),
        STORED_SCHEMA,
    )


def messages(spark: SparkSession, payloads: Iterable[object]) -> DataFrame:
    """Create a DataFrame of messages with ``msg_offset`` starting at 0."""
    return create_df(
        spark,
        (message(offset, payload) for offset, payload in enumerate(payloads)),
        MESSAGE_SCHEMA,
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Sequence, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` over a ``value`` column holding ``values`` and return the results in input order."""
    input_df = create_df(spark, enumerate(values), f"position int, value {data_type}")
    return [
        row.result
        for row in sorted(
            input_df.select("position", expression.alias("result")).collect()
        )
    ]


def write_parquet_atomically(
    directory: Path, rows: Iterable[dict], schema: str
) -> None:
    """Add one Parquet file to ``directory`` atomically, so a running stream never reads a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), directory / "_landing")
    (directory / "_landing").rename(
        directory / f"part-{len(list(directory.iterdir())):03d}.parquet"
    )


def _to_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
