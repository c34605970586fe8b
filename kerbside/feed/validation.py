"""Decode clean messages and validate them against the arrivals table schema."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    forall,
    is_variant_null,
    lit,
    octet_length,
    struct,
    substring,
    when,
)

from kerbside.feed.cleaning import JSON_PREDICTION
from kerbside.functions.clock import parse_wall_clock
from kerbside.functions.json_text import json_int, json_object
from kerbside.functions.text import unpadded_length
from kerbside.model import (
    FIELDS,
    INTEGER,
    POSITION_COLUMNS,
    POSITION_SCHEMA,
    TEXT_FIELDS,
    TIME,
    Field,
)
from kerbside.operators.projection import with_column_no_pushdown

REJECTED_SCHEMA = (
    f"{POSITION_SCHEMA}, arrived_at timestamp_ntz, payload binary, "
    "faults array<struct<field_name: string, reason: string, text_length: int>>"
)


def has_overlong_text() -> Column:
    """Return whether any text field exceeds its maximum length, ignoring trailing spaces. Never null."""
    return coalesce(reduce(or_, map(_is_overlong, TEXT_FIELDS)), lit(False))


def _is_overlong(field: Field) -> Column:
    # Check the byte length first: it is cheap and short-circuits for nearly every row.
    return (octet_length(field.column) > field.max_length) & (
        unpadded_length(field.column) > field.max_length
    )


def enforce_text_limits(df: DataFrame) -> DataFrame:
    """Drop rows with overlong text, and truncate trailing spaces beyond the limit in the remaining rows."""
    return _truncate_text_fields(df.where(~has_overlong_text()))


def _truncate_text_fields(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            field.column: substring(field.column, 1, field.max_length)
            for field in TEXT_FIELDS
        }
    )


def decode(messages: DataFrame) -> DataFrame:
    """Parse clean messages into nine typed columns. ``faults`` and ``payload`` are null for valid messages.

    Timestamp offsets are ignored because producers label UTC values with their own local offset.
    """
    parsed_df = with_column_no_pushdown(
        messages, "_json", json_object(col("payload").cast("string"), JSON_PREDICTION)
    )
    typed_df = parsed_df.withColumns(
        {field.column: _parse_field(field) for field in FIELDS}
    )
    checks = [
        (col("_json").isNull(), _build_fault("payload", "not_object")),
        *map(_build_field_check, FIELDS),
    ]
    faults = array_compact(
        array(*(when(is_invalid, fault) for is_invalid, fault in checks))
    )
    validated_df = with_column_no_pushdown(
        typed_df,
        "faults",
        when(reduce(or_, (is_invalid for is_invalid, _ in checks)), faults),
    )
    return validated_df.withColumn(
        "payload", when(col("faults").isNotNull(), col("payload"))
    ).drop("_json")


def _parse_field(field: Field) -> Column:
    raw_value = col("_json")[field.json_name]
    if field.type == INTEGER:
        return json_int(raw_value)
    return parse_wall_clock(raw_value) if field.type == TIME else raw_value


def _build_field_check(field: Field) -> tuple[Column, Column]:
    """Return a field's failure condition and the fault to report when it is true."""
    raw_value = col("_json")[field.json_name]
    parsed_is_null = col(field.column).isNull()
    if field.type == INTEGER:
        return parsed_is_null & raw_value.isNotNull() & ~is_variant_null(
            raw_value
        ), _build_fault(field.column, "bad_integer")
    if field.type == TIME:
        return parsed_is_null & raw_value.isNotNull(), _build_fault(
            field.column, "bad_time"
        )
    return _is_overlong(field), _build_fault(
        field.column, "too_long", unpadded_length(field.column)
    )


def _build_fault(field_name: str, reason: str, length: Column | None = None) -> Column:
    return struct(
        lit(field_name).alias("field_name"),
        lit(reason).alias("reason"),
        lit(length).cast("int").alias("text_length"),
    )


def get_valid_predictions(decoded_df: DataFrame) -> DataFrame:
    """Return the predictions that passed validation, in the table's storage format."""
    return _truncate_text_fields(decoded_df.where(col("faults").isNull())).drop(
        "payload", "faults"
    )


def repaired(decoded_df: DataFrame) -> DataFrame:
    """Return the predictions that failed only length checks, with their text fields truncated to fit."""
    only_too_long = forall("faults", lambda fault: fault.reason == "too_long")
    return _truncate_text_fields(decoded_df.where(only_too_long)).drop(
        "payload", "faults"
    )


def get_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original payload and list of faults."""
    invalid_df = decoded_df.where(col("faults").isNotNull())
    return invalid_df.select(*POSITION_COLUMNS, "arrived_at", "payload", "faults")
