"""Text normalization: JSON serialization, row hashes, tax id cleanup and title tokenization."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    lower,
    regexp_replace,
    rtrim,
    sha2,
    split,
    struct,
    to_json,
    translate,
    when,
)
from pyspark.sql.types import DecimalType, StructField, StructType

ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"
JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": ISO_TIMESTAMP_FORMAT}

# Accented lowercase Latin-1 letters and their unaccented equivalents.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x100))
    if unicodedata.decomposition(letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def to_json_string(*columns: Column | str) -> Column:
    """Serialize the columns as a compact JSON object, preserving nulls and microsecond precision."""
    return to_json(struct(*columns), JSON_OPTIONS)


def row_hash(schema: StructType, columns: Sequence[str]) -> Column:
    """Return the SHA-256 hex digest of the given columns of ``schema``, serialized as a JSON object.

    Decimals are hashed as strings without trailing zeros, so changing their scale does not change the hash.
    """
    return sha2(
        to_json_string(*(_strip_trailing_zeros(schema[name]) for name in columns)), 256
    )


def _strip_trailing_zeros(field: StructField) -> Column:
    value = col(field.name)
    if not isinstance(field.dataType, DecimalType):
        return value
    digits = value.try_cast("string")
    if field.dataType.scale > 0:
        digits = rtrim(rtrim(digits, lit("0")), lit("."))
    return digits.alias(field.name)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so Unicode case mapping cannot turn other letters into a valid code."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def clean_tax_id(tax_id: str) -> Column:
    """Normalize a tax id to uppercase alphanumerics. Return null for placeholders (ids with no nonzero digit)."""
    return when(
        col(tax_id).rlike("[1-9]"),
        ascii_upper(regexp_replace(tax_id, "[^A-Za-z0-9]", "")),
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase, unaccented words, regardless of its Unicode normalization form."""
    normalized = translate(
        regexp_replace(lower(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED
    )
    return array_remove(split(normalized, r"(?U)\s+"), "")
