"""Extract strictly typed values from untrusted JSON. Malformed or mistyped input returns null and never raises."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    lit,
    map_contains_key,
    octet_length,
    overlay,
    regexp_replace,
    schema_of_variant,
    substring,
    substring_index,
    transform,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # By default, one oversized value makes the parser reject the whole document, even if that field is never read.
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}
# Randomly generated on each run so that it cannot collide with document content.
_END_SENTINEL = secrets.token_hex(16)

# The parser also rejects documents with field names over this length, and the limit is not configurable. The
# pattern matches each JSON string in turn and captures it in full, except for long field names, which it truncates.
_MAX_FIELD_NAME_LENGTH = 50_000
_JSON_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_LONG_FIELD_NAME_PATTERN = rf'("{_JSON_CHAR_PATTERN}{{0,{_MAX_FIELD_NAME_LENGTH // 2}}}+)(?:{_JSON_CHAR_PATTERN}++(?="\s*+:))?((?:[^"\\]++|\\.)*+"?)'

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MINUTE_PREFIX_LENGTH = len("2025-01-31T08:00")
_DIGITS_PATTERN = r"\A\d+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(\d++(\.\d*+)?|\.\d++)([eE][+-]?\d++)?\s*+\z"


def parse_object(text: Column | str) -> Column:
    """Parse a JSON object into a map of variants. Return null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with a sentinel, which must parse as the second element. In very long documents, field names are
    truncated to 25,000 characters. Values are never truncated.
    """
    truncated = when(
        octet_length(text) > _MAX_FIELD_NAME_LENGTH,
        regexp_replace(text, _LONG_FIELD_NAME_PATTERN, "$1$2"),
    )
    wrapped = concat(
        lit("["), coalesce(truncated, text), lit(f',{{"{_END_SENTINEL}":0}}]')
    )
    elements = from_json(wrapped, "array<variant>", _STRICT_JSON_OPTIONS).try_cast(
        "array<map<string,variant>>"
    )

    def extract_single_object(parsed: Column) -> Column:
        return when(map_contains_key(get(parsed, 1), _END_SENTINEL), get(parsed, 0))

    # Bind the array to a lambda argument so it is evaluated once despite being referenced twice.
    return transform(array(elements), extract_single_object)[0]


def json_type(value: Column) -> Column:
    """Return the JSON type name: string, number, boolean, object, array or null. SQL NULL maps to missing."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_names = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "OBJECT": "object",
        "ARRAY": "array",
        "VOID": "null",
    }
    type_map = create_map(*(lit(name) for pair in type_names.items() for name in pair))
    return when(value.isNull(), "missing").otherwise(
        coalesce(type_map[variant_type], lit("number"))
    )


def as_text(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_flag(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer or a string of digits to int."""
    is_integer = (schema_of_variant(value) == "BIGINT") | as_text(value).rlike(
        _DIGITS_PATTERN
    )
    return when(is_integer, value.try_cast("int"))


def as_number(value: Column) -> Column:
    """Cast a number, boolean or plain numeric string to a finite double. Formats such as '1.234,50' return null."""
    text = as_text(value)
    number = value.try_cast("double")
    return when(
        coalesce(text.rlike(_NUMBER_PATTERN), lit(True))
        & (F.abs(number) < float("inf")),
        number,
    )


def as_instant(value: Column) -> Column:
    """Parse an ISO 8601 extended-format timestamp. Return null if it has no UTC offset or Z suffix."""
    text = value.try_cast("string")
    with_seconds = when(
        substring(text, _MINUTE_PREFIX_LENGTH + 1, 1) == ":", text
    ).otherwise(overlay(text, lit(":00"), _MINUTE_PREFIX_LENGTH + 1, 0))
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def get_nested_field(value: Column, name: str) -> Column:
    """Return a field of a nested object, or null if the value is not an object."""
    return try_variant_get(value, f"$.{name}", "variant")
