"""Parse raw messages (JSON arrays of predictions) into typed rows and clean messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    expr,
    from_json,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from kerbside.feed.polls import FAILED_FETCH
from kerbside.feed.positions import log_order
from kerbside.functions.clock import parse_utc_millis, time_literal
from kerbside.functions.json_text import (
    WHITE_SPACE,
    parse_json_elements,
    json_int,
    starts_with_token,
    decode_utf8,
)
from kerbside.model import FIELDS, INTEGER, PREDICTION_COLUMNS, TIME_COLUMNS, Field
from kerbside.operators.projection import with_column_no_pushdown

# JSON schema of a prediction. These types accept any value, so one invalid field does not affect the others.
JSON_PREDICTION = StructType(
    [
        StructField(
            field.json_name, VariantType() if field.type == INTEGER else StringType()
        )
        for field in FIELDS
    ]
)

# Always write all nine fields, including nulls, so that consumers can rely on every key being present.
CLEAN_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}

MESSAGE_COLUMNS = ("log_partition", "msg_offset", "arrived_at")
UNUSABLE_SCHEMA = "log_partition int, msg_offset bigint, arrived_at timestamp_ntz, reason string, payload binary"


def parse_payload() -> Column:
    """Parse ``payload`` into predictions. Return null unless it is a JSON object or an array of objects and nulls."""
    text = col("payload").cast("string")
    return when(
        ~starts_with_token(text, FAILED_FETCH),
        parse_json_elements(text, JSON_PREDICTION),
    )


def explode_payloads(
    messages: DataFrame, keep: Sequence[str] = MESSAGE_COLUMNS
) -> DataFrame:
    """Explode payloads into one row per element, leaving timestamps as strings and the countdown in seconds."""
    exploded_df = messages.select(
        *keep, posexplode(parse_payload()).alias("element_index", "element")
    )
    return exploded_df.select(
        *keep, "element_index", *map(_extract_element_field, FIELDS)
    )


def _extract_element_field(field: Field) -> Column:
    value = col("element")[field.json_name]
    return (json_int(value) if field.type == INTEGER else value).alias(field.column)


def parse_times(df: DataFrame) -> DataFrame:
    """Parse the three time columns from strings into UTC timestamps."""
    return df.withColumns(
        {column: parse_utc_millis(col(column)) for column in TIME_COLUMNS}
    )


def to_whole_minutes(df: DataFrame) -> DataFrame:
    """Convert ``timetostation`` from seconds to minutes, truncating toward zero: -59 becomes 0 and 299 becomes 4."""
    return df.withColumn("timetostation", expr("timetostation div 60").cast("int"))


def clean(messages: DataFrame, keep: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """Return one typed row per prediction, with its ``element_index`` and the columns in ``keep``."""
    return to_whole_minutes(parse_times(explode_payloads(messages, keep)))


def clean_with_errors(messages: DataFrame) -> DataFrame:
    """Return the rows of both :func:`clean` and :func:`unusable_messages`, parsing each payload once.

    ``reason`` and ``payload`` are null for prediction rows.
    """
    metadata_columns = [*MESSAGE_COLUMNS, "reason", "payload"]
    exploded_df = _classify_messages(messages).select(
        *metadata_columns,
        posexplode_outer("elements").alias("element_index", "element"),
    )
    return to_whole_minutes(
        parse_times(
            exploded_df.select(
                *metadata_columns, "element_index", *map(_extract_element_field, FIELDS)
            )
        )
    )


def unusable_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that yield no predictions, with their original payload and a ``reason``."""
    return (
        _classify_messages(messages).where(col("reason").isNotNull()).drop("elements")
    )


def _classify_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into ``elements``, populating ``payload`` and ``reason`` only if there are none."""
    is_unusable = coalesce(array_size("elements"), lit(0)) == 0
    return with_column_no_pushdown(messages, "elements", parse_payload()).select(
        *MESSAGE_COLUMNS,
        when(is_unusable, _unusable_reason()).alias("reason"),
        when(is_unusable, col("payload")).alias("payload"),
        "elements",
    )


def _unusable_reason() -> Column:
    text = btrim(decode_utf8("payload"), lit(WHITE_SPACE))
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(text == FAILED_FETCH, "failed_fetch")
        .when(text.rlike(rf"^\[[{WHITE_SPACE}]*\]\z"), "empty")
        .otherwise("malformed")
    )


def to_clean_messages(predictions: DataFrame) -> DataFrame:
    """Replace the nine prediction columns with a ``payload`` that serialises them as one JSON object."""
    payload = to_json(
        struct(*(col(field.column).alias(field.json_name) for field in FIELDS)),
        CLEAN_JSON_OPTIONS,
    )
    return predictions.withColumn("payload", payload.cast("binary")).drop(
        *PREDICTION_COLUMNS
    )


def from_clean_messages(messages: DataFrame) -> DataFrame:
    """Deserialise the output of :func:`to_clean_messages`. Use :mod:`kerbside.feed.validation` for other producers."""
    schema = ", ".join(f"{field.json_name} {field.type}" for field in FIELDS)
    parsed_df = messages.withColumn(
        "payload", from_json(col("payload").cast("string"), schema, CLEAN_JSON_OPTIONS)
    )
    return parsed_df.withColumns(
        {field.column: col("payload")[field.json_name] for field in FIELDS}
    ).drop("payload")


def peek(messages: DataFrame, start: datetime) -> DataFrame:
    """Return the first message in log order that arrived at or after ``start``, with its payload as text."""
    first_message = (
        messages.where(col("arrived_at") >= time_literal(start))
        .orderBy(*log_order())
        .limit(1)
    )
    return first_message.select(
        "msg_offset", "arrived_at", decode_utf8("payload").alias("payload_text")
    )
