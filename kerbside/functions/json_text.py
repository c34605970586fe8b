"""Strict JSON parsing with built-in expressions.

``from_json`` stops at the end of the first value and ignores what follows, so ``[1] junk`` would
pass as valid. This module wraps the text in a larger document that starts and ends with a random
sentinel token. The sentinel only appears at its expected position if the text was exactly one JSON
value, so validation and parsing take a single pass.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    ltrim,
    make_valid_utf8,
    parse_json,
    replace,
    schema_of_variant,
    size,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

WHITE_SPACE = " \t\r\n"

_TOKEN = uuid.uuid4().hex
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def decode_utf8(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(
        (col(payload) if isinstance(payload, str) else payload).cast("string")
    )


def starts_with_token(text: Column, token: str) -> Column:
    """Return whether ``text`` starts with ``token``, ignoring leading whitespace."""
    return ltrim(text, lit(WHITE_SPACE)).startswith(token)


def parse_json_elements(text: Column, schema: StructType | None = None) -> Column:
    """Parse a JSON array, treating any other JSON value as a single-element array.

    Elements are parsed with ``schema``, whose first field must be a string, or returned as strings
    if no schema is given. The result is null if the text is not exactly one JSON value, or if there
    is a schema and an element is neither an object nor null.
    """
    if schema is None or not any(
        isinstance(field.dataType, VariantType) for field in schema
    ):
        return _parse_elements_strict(text, schema)
    return coalesce(
        _parse_elements_strict(text, schema), _parse_elements_fallback(text, schema)
    )


def _parse_elements_fallback(text: Column, schema: StructType) -> Column:
    """Parse valid JSON containing values that a variant cannot represent, such as objects with duplicate keys.

    This slower path replaces each such value with an empty object, preserving the other fields and elements.
    """
    variant_fields = [
        field.name for field in schema if isinstance(field.dataType, VariantType)
    ]

    def build_string_schema(prefix: str) -> StructType:
        return StructType(
            [StructField(prefix + name, StringType()) for name in schema.names]
        )

    def with_variants(element: Column, marked_element: Column) -> Column:
        for name in variant_fields:
            value = element[name]
            json_type = infer_marked_json_type(marked_element[f" {name}"])
            parsed = coalesce(try_parse_json(value), parse_json(lit("{}")))
            variant = when(json_type == "string", value.cast("variant")).when(
                json_type != "null", parsed
            )
            element = element.withField(name, variant)
        return element

    elements = _parse_elements_strict(text, build_string_schema(""))
    marked_elements = _parse_elements_strict(
        mark_strings(text), build_string_schema(" ")
    )
    return zip_with(elements, marked_elements, with_variants)


def _parse_elements_strict(text: Column, schema: StructType | None) -> Column:
    is_array = starts_with_token(text, "[")
    sentinel_json = f'{{"{schema.names[0]}":"{_TOKEN}"}}' if schema else f'"{_TOKEN}"'
    document = concat(
        when(is_array, f'{{"{_TOKEN}":[').otherwise(f'{{"{_TOKEN}":[['),
        text,
        when(is_array, f",[{sentinel_json}]]}}").otherwise(f"],[{sentinel_json}]]}}"),
    )
    document_schema = (
        StructType()
        .add(_TOKEN, ArrayType(ArrayType(schema or StringType())))
        .add("broken", StringType())
    )

    def extract_if_valid(parsed: Column) -> Column:
        elements = get(parsed[_TOKEN], 0)
        sentinel = get(get(parsed[_TOKEN], 1), 0)
        sentinel_matches = (sentinel[schema.names[0]] if schema else sentinel) == _TOKEN
        return when(
            parsed["broken"].isNull()
            & sentinel_matches
            & (is_array | (size(elements) == 1)),
            elements,
        )

    # Bind the document to a lambda argument so that it is parsed once, however often it is referenced.
    return transform(
        array(from_json(document, document_schema, _STRICT_JSON_OPTIONS)),
        extract_if_valid,
    )[0]


def json_object(text: Column, schema: StructType) -> Column:
    """Parse ``text`` with ``schema``. Return null unless it is exactly one JSON object."""
    return when(starts_with_token(text, "{"), get(parse_json_elements(text, schema), 0))


def json_int(value: Column) -> Column:
    """Extract a 32-bit JSON integer from a variant. Other values, including ``"7"`` and ``7.0``, give null."""
    return when(
        schema_of_variant(value) == "BIGINT", try_variant_get(value, "$", "int")
    )


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant. Other values give null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def mark_strings(text: Column) -> Column:
    """Prefix every string in JSON ``text`` with a space, including object keys.

    Values parsed as strings lose their quotes, so ``"7"`` looks like ``7``; the prefix distinguishes
    them. Escaped quotes are rewritten first, and the parser ignores the space added after a closing quote.
    """
    for search, replacement in ((r"\\", r"\u005c"), (r"\"", r"\u0022"), ('"', '" ')):
        text = replace(text, lit(search), lit(replacement))
    return text


def infer_marked_json_type(value: Column) -> Column:
    """Infer the JSON type of a value parsed as a string from the output of :func:`mark_strings`."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith(" "), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
