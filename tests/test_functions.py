"""Edge cases of the text, parsing and codec expressions."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillflow.functions import codec
from tillflow.functions.parse import (
    date_or_null,
    date_with_fallback,
    decimal_or_null,
    double_or_null,
    int_or_null,
    is_number_text,
    timestamp_or_null,
    truncated_int_or_null,
)
from tillflow.functions.text import full_name, title_case


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", [
    ("SAM-LEE o'neil", "Sam-lee O'neil"),
    ("red WIDGET", "Red Widget"),
    ("mc-DONALD  x", "Mc-donald  X"),
    ("  two  sp", "  Two  Sp"),
    ("ß straße", "ß Straße"),
    ("éCOLE", "École"),
    ("", ""),
    (None, None),
])
def test_title_case(spark, text, expected):
    assert one(spark, text, title_case) == expected


def test_full_name_skips_null_keeps_empty(spark):
    df = spark.createDataFrame([("ann", None, "lee"), ("ann", "", "lee"), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(full_name("a", "b", "c")).collect()]
    assert got == ["ann lee", "ann  lee", ""]


@pytest.mark.parametrize("text,expected", [
    ("7", 7), (" 7 ", 7), ("+3", 3), ("-0", 0), ("00501", 501), ("2.0", None), ("two", None),
    ("C12", None), ("2147483648", None), ("", None), (None, None), ("1e2", None),
])
def test_int_or_null(spark, text, expected):
    assert one(spark, text, int_or_null) == expected


@pytest.mark.parametrize("text,expected", [
    ("1e2", 100.0), (" 12.5 ", 12.5), (".5", 0.5), ("-Infinity", float("-inf")), ("inf", float("inf")),
    ("free", None), ("n/a", None), ("5%", None), ("1,024.50", None), ("1.5d", None), ("", None),
])
def test_double_or_null(spark, text, expected):
    assert one(spark, text, double_or_null) == expected


def test_signs_of_special_numbers(spark):
    assert one(spark, "\t-Infinity\x0b", double_or_null) == float("-inf")
    assert one(spark, " +INF\n", double_or_null) == float("inf")
    assert str(one(spark, "-nan", double_or_null)) == "nan"


def test_nan_is_a_number(spark):
    value = one(spark, "NaN", double_or_null)
    assert value != value
    assert one(spark, "NaN", is_number_text) is True


@pytest.mark.parametrize("text,expected", [("7.9", 7), ("-7.9", -7), ("NaN", None), ("Infinity", None), ("56.0", 56)])
def test_truncated_int(spark, text, expected):
    assert one(spark, text, truncated_int_or_null) == expected


@pytest.mark.parametrize("text,expected", [
    ("2020-03-04", dt.date(2020, 3, 4)), ("2020-3-4", dt.date(2020, 3, 4)), ("2020-02-30", None),
    ("2020-03-04 05:06:07", None), ("2020", None), ("", None), ("04.03.2020", None), ("2020/03/04", None),
])
def test_date_rule(spark, text, expected):
    assert one(spark, text, date_or_null) == expected


@pytest.mark.parametrize("text,expected", [
    ("2020-03-04 05:06:07.4", dt.datetime(2020, 3, 4, 5, 6, 7, 400000)),
    ("2020-03-04 05:06:07", dt.datetime(2020, 3, 4, 5, 6, 7)),
    ("2020-03-04", None), ("2020-03-04T05:06:07", None), ("2020-03-04 05:06:07.1234567", None),
])
def test_timestamp_rule(spark, text, expected):
    assert one(spark, text, timestamp_or_null) == expected


def test_date_fallback_takes_date_part_of_a_time(spark):
    assert one(spark, "2024-05-06 10:00:00", date_with_fallback) == dt.date(2024, 5, 6)
    assert one(spark, "2024-05-06T10:00:00", date_with_fallback) is None


@pytest.mark.parametrize("text,expected", [("2.675", "2.68"), ("1e2", "100.00"), ("NaN", None), ("free", None)])
def test_price_in_cents(spark, text, expected):
    value = one(spark, text, lambda c: decimal_or_null(c, 12, 2))
    assert (str(value) if value is not None else None) == expected


@pytest.mark.parametrize("raw,reason", [
    (b'{"a": "1"}', None),
    (b'{"a": "1"} trailing', codec.NOT_JSON_OBJECT),
    (b'{"a": "1"}{"b": "2"}', codec.NOT_JSON_OBJECT),
    (b'[{"a": "1"}]', codec.NOT_JSON_OBJECT),
    (b'{"a": "1"', codec.NOT_JSON_OBJECT),
    (b"not json", codec.NOT_JSON_OBJECT),
    (b' \n{"a": [{}]} ', None),
    (b'{"a": NaN}', codec.NOT_JSON_OBJECT),
    (b'"{}"', codec.NOT_JSON_OBJECT),
    (b"", codec.NOT_JSON_OBJECT),
    (b"\xff\xfe{}", codec.INVALID_UTF8),
])
def test_decode_status(spark, raw, reason):
    # Message bytes made up for the test, including broken and non-UTF-8 values.
    df = spark.createDataFrame([(bytearray(raw),)], "v binary")
    assert df.select(codec.decode_status(F.col("v"))).first()[0] == reason


def test_json_round_trip_keeps_nulls(spark):
    df = spark.createDataFrame([("1", None, "")], "a string, b string, c string")
    encoded = df.select(codec.encode_json("a", "b", "c").alias("v"))
    text = bytes(encoded.first()["v"]).decode("utf-8")
    assert json.loads(text) == {"a": "1", "b": None, "c": ""}
    back = encoded.select(codec.decode_fields(F.col("v"), ["a", "b", "c"]).alias("f")).select("f.*").first()
    assert tuple(back) == ("1", None, "")
