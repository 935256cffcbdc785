"""Message codecs: decode a message value into named text fields, encode rows as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVALID_UTF8 = "invalid_utf8"
NOT_JSON_OBJECT = "not_json_object"

_AFTER = "after the value"


def value_text(value: Column) -> Column:
    """The value bytes as text (no validation; see :func:`decode_status`)."""
    return value.cast("string")


def decode_status(value: Column) -> Column:
    """NULL for a value holding exactly one JSON object, else the reason it does not.

    The bytes must be valid UTF-8. The text must parse as a JSON object by the
    strict rules, double quotes included. It is parsed in an array, with a mark
    after it; text that goes on after its object never leaves the mark in second place.
    """
    return decode_status_of_text(value_text(value), value)


def decode_status_of_text(text: Column, value: Column) -> Column:
    """:func:`decode_status` given the value already read as text."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{_AFTER}"]')), "array<string>", strict)
    single_object = F.ltrim(text, F.lit(" \t\n\r")).startswith("{") & F.coalesce(F.slice(listed, 2, 2) == F.array(F.lit(_AFTER)), F.lit(False))
    return (
        F.when(value.isNull() | ~F.is_valid_utf8(text), F.lit(INVALID_UTF8))
        .when(~single_object, F.lit(NOT_JSON_OBJECT))
    )


def decode_fields(value: Column, names: list[str]) -> Column:
    """A struct of the named fields as text; absent keys and JSON null give NULL.

    Values that are JSON numbers or nested values come back as their JSON text.
    Call only on values whose :func:`decode_status` is NULL.
    """
    return decode_text_fields(value_text(value), names)


def decode_text_fields(text: Column, names: list[str]) -> Column:
    """:func:`decode_fields` given the value already read as text."""
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(text, schema)


def encode_json(*cols: str | Column) -> Column:
    """A row as a UTF-8 JSON object; NULL values are written as JSON null, none is left out."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).cast("binary")
