"""Typing rules for the text fields of extracts and messages.

Every rule is a native Spark expression. A text is checked against a pattern
before it is cast, because a bare cast accepts too much (a time after a date,
``1.5d`` as a number, ``7.0`` as an integer in some modes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.text import is_blank, strip_white

# An optionally signed integer with optional outer white space.
INT_TEXT_RE = r"^\s*[+-]?[0-9]+\s*$"
# A decimal or exponent number, or NaN / Infinity in any case.
NUMBER_TEXT_RE = r"(?i)^\s*[+-]?(nan|inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)\s*$"
# year-month-day with one or two digit month and day.
DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# date, a single space, then time with an optional fraction of up to six digits.
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}([.][0-9]{1,6})?$"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def int_or_null(c: Column) -> Column:
    """INT of an integer text within INT range, else NULL (``2.0`` and ``C12`` give NULL)."""
    return F.when(c.rlike(INT_TEXT_RE), strip_white(c).try_cast("int"))


def is_int_text(c: Column) -> Column:
    return F.coalesce(c.rlike(INT_TEXT_RE) & strip_white(c).try_cast("int").isNotNull(), F.lit(False))


def is_optional_int_text(c: Column) -> Column:
    """NULL, ``''`` or an integer text: the rule for reference ids."""
    return is_blank(c) | is_int_text(c)


def double_or_null(c: Column) -> Column:
    """DOUBLE of a number text (NaN and infinities included), else NULL."""
    # Of the texts that match, only a NaN with a sign can't be cast.
    return F.when(c.rlike(NUMBER_TEXT_RE), F.coalesce(strip_white(c).try_cast("double"), F.lit(float("nan"))))


def is_number_text(c: Column) -> Column:
    return double_or_null(c).isNotNull()


def is_optional_number_text(c: Column) -> Column:
    return is_blank(c) | is_number_text(c)


def truncated_int_or_null(c: Column) -> Column:
    """A finite number truncated toward zero, when it fits INT (``-7.9`` gives -7)."""
    d = double_or_null(c)
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    truncated = F.when(d < 0, F.ceil(d)).otherwise(F.floor(d))
    fits = (truncated >= F.lit(INT_MIN)) & (truncated <= F.lit(INT_MAX))
    return F.when(finite & fits, truncated.cast("int"))


def is_optional_truncated_int_text(c: Column) -> Column:
    return is_blank(c) | F.coalesce(truncated_int_or_null(c).isNotNull(), F.lit(False))


def blank_to_null(typed: Column, raw: Column) -> Column:
    """NULL when the raw text is NULL or ``''``, else the typed value."""
    return F.when(~is_blank(raw), typed)


def date_or_null(c: Column) -> Column:
    """DATE of ``yyyy-M-d`` text that names a real day, else NULL."""
    return F.when(c.rlike(DATE_RE), c.try_cast("date"))


def timestamp_or_null(c: Column) -> Column:
    """TIMESTAMP_NTZ of ``yyyy-M-d H:m:s[.ffffff]`` text that names a real time, else NULL."""
    return F.when(c.rlike(TIMESTAMP_RE), c.try_cast("timestamp_ntz"))


def date_with_fallback(c: Column) -> Column:
    """The date rule, else the date part of a text matching the timestamp rule."""
    return F.coalesce(date_or_null(c), F.to_date(timestamp_or_null(c)))


def decimal_or_null(c: Column, precision: int = 12, scale: int = 2) -> Column:
    """A number text rounded half up to ``scale`` decimals; NaN, infinities and overflow give NULL."""
    d = double_or_null(c)
    finite = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    exact = strip_white(c).try_cast("decimal(38,12)")
    return F.when(finite, F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def discount_decimal(c: Column) -> Column:
    """A double discount as DECIMAL(6,4), rounded half up; out of range gives NULL."""
    return c.try_cast("decimal(6,4)")
