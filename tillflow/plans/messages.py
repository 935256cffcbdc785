"""Validation and typing of employee, product and sale records.

The same rules apply to decoded messages of the three topics and to lines of
the CSV extracts, so batch and stream loads agree on what a valid row is. A
record is rejected by the first failed check; a rejected record claims no key.

Typing runs in three steps: the raw texts, then each text parsed once
(pattern test and cast), then the checks and typed values, which only refer
to the parsed columns. The decoded fields and the parsed columns are produced
by a one-row generator (``once``): the optimizer does not push a later filter
(such as "valid rows only") through a generator, so it cannot copy the JSON
parse or the patterns into that filter and run them again for every
reference. Each parse is computed once per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import entities as E
from tillflow.functions import codec
from tillflow.functions.parse import (
    INT_MAX,
    INT_MIN,
    date_or_null,
    double_or_null,
    int_or_null,
    timestamp_or_null,
)
from tillflow.functions.text import is_blank
from tillflow.operators.projection import once

DateRule = Callable[[Column], Column]
#: Given a field's name and text, and whether it takes integers only, the text to check instead.
Mend = Callable[[str, Column, bool], Column]


@dataclass(frozen=True)
class RecordRules:
    """Which field of a record is typed how; ``order`` is the typed column order."""

    key: str
    ids: tuple[str, ...] = ()
    ints: tuple[str, ...] = ()
    numbers: tuple[str, ...] = ()
    truncated: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()
    timestamps: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


RULES = {
    E.EMPLOYEES_TOPIC: RecordRules(key="EmployeeID", ids=("CityID",), dates=("BirthDate", "HireDate"),
                                   order=tuple(E.EMPLOYEE_COLUMNS)),
    E.PRODUCTS_TOPIC: RecordRules(key="ProductID", ids=("CategoryID",), numbers=("Price",),
                                  truncated=("VitalityDays",), timestamps=("ModifyDate",),
                                  order=tuple(E.PRODUCT_COLUMNS)),
    E.SALES_TOPIC: RecordRules(key="SalesID", ids=("SalesPersonID", "CustomerID", "ProductID"), ints=("Quantity",),
                               numbers=("Discount", "TotalPrice"), dates=("SalesDate",),
                               order=tuple(E.SALES_COLUMNS)),
}


def _raw(n: str) -> str:
    return f"_r_{n}"


def _parse_stage(rules: RecordRules, date_rule: DateRule) -> dict[str, Column]:
    """Each text parsed once: integers, numbers, dates and times."""
    cols: dict[str, Column] = {}
    for n in (rules.key, *rules.ids, *rules.ints):
        cols[f"_i_{n}"] = int_or_null(F.col(_raw(n)))
    for n in (*rules.numbers, *rules.truncated):
        cols[f"_d_{n}"] = double_or_null(F.col(_raw(n)))
    for n in rules.dates:
        cols[f"_dt_{n}"] = date_rule(F.col(_raw(n)))
    for n in rules.timestamps:
        cols[f"_ts_{n}"] = timestamp_or_null(F.col(_raw(n)))
    for n in (rules.key, *rules.ids, *rules.ints, *rules.numbers, *rules.truncated):
        cols[f"_b_{n}"] = is_blank(F.col(_raw(n)))
    return cols


def _truncated(n: str) -> Column:
    d = F.col(f"_d_{n}")
    t = F.when(d < 0, F.ceil(d)).otherwise(F.floor(d))
    ok = ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))) & (t >= F.lit(INT_MIN)) & (t <= F.lit(INT_MAX))
    return F.when(ok, t.cast("int"))


def _check_and_type(rules: RecordRules) -> tuple[Column, list[Column]]:
    checks: list[tuple[Column, str]] = [
        (F.col(f"_b_{rules.key}"), f"missing_key:{rules.key}"),
        (F.col(f"_i_{rules.key}").isNull(), f"bad_key:{rules.key}"),
    ]
    for n in rules.ids:
        checks.append((~F.col(f"_b_{n}") & F.col(f"_i_{n}").isNull(), f"bad_id:{n}"))
    for n in rules.ints:
        checks.append((~F.col(f"_b_{n}") & F.col(f"_i_{n}").isNull(), f"bad_int:{n}"))
    for n in rules.numbers:
        checks.append((~F.col(f"_b_{n}") & F.col(f"_d_{n}").isNull(), f"bad_number:{n}"))
    for n in rules.truncated:
        checks.append((~F.col(f"_b_{n}") & F.coalesce(_truncated(n).isNull(), F.lit(True)), f"bad_number:{n}"))
    reason = None
    for failed, label in checks:
        reason = F.when(failed, F.lit(label)) if reason is None else reason.when(failed, F.lit(label))

    typed = []
    for n in rules.order:
        if n == rules.key:
            c = F.col(f"_i_{n}")
        elif n in rules.ids or n in rules.ints:
            c = F.when(~F.col(f"_b_{n}"), F.col(f"_i_{n}"))
        elif n in rules.numbers:
            c = F.when(~F.col(f"_b_{n}"), F.col(f"_d_{n}"))
        elif n in rules.truncated:
            c = F.when(~F.col(f"_b_{n}"), _truncated(n))
        elif n in rules.dates:
            c = F.col(f"_dt_{n}")
        elif n in rules.timestamps:
            c = F.col(f"_ts_{n}")
        else:
            c = F.col(_raw(n))
        typed.append(c.alias(n))
    return reason, typed


def _type_records(raw: DataFrame, topic: str, date_rule: DateRule, carried: list[str],
                  status: str | None = None) -> DataFrame:
    rules = RULES[topic]
    parsed = once(raw, _parse_stage(rules, date_rule))
    reason, typed = _check_and_type(rules)
    if status:
        reason = F.coalesce(F.col(status), reason)
    return parsed.select(*carried, *typed, reason.alias("reject_reason"))


def type_messages(messages: DataFrame, topic: str, date_rule: DateRule = date_or_null, mend: Mend | None = None) -> DataFrame:
    """Decode and type the messages of one topic.

    Keeps the envelope (topic, partition, offset, timestamp, value), adds the
    typed columns and ``reject_reason``: NULL for a valid message, else the
    first failed check (``invalid_utf8``, ``not_json_object``, a key or field
    check). ``mend`` may change the texts of id and number fields before they are checked.
    """
    rules = RULES[topic]
    whole = (rules.key, *rules.ids, *rules.ints)

    def text_of(n: str) -> Column:
        text = F.col("_f").getField(n)
        return mend(n, text, n in whole) if mend and n in (*whole, *rules.numbers, *rules.truncated) else text

    names = E.TOPIC_COLUMNS[topic]
    envelope = [c for c in ("topic", "partition", "offset", "timestamp", "value") if c in messages.columns]
    text = messages.select(*envelope, codec.value_text(F.col("value")).alias("_txt"))
    decoded = once(text, {
        "_status": codec.decode_status_of_text(F.col("_txt"), F.col("value")),
        "_f": codec.decode_text_fields(F.col("_txt"), names),
    })
    raw = decoded.select(*envelope, "_status", *[text_of(n).alias(_raw(n)) for n in names])
    return _type_records(raw, topic, date_rule, envelope, status="_status")


def type_lines(lines: DataFrame, topic: str, date_rule: DateRule = date_or_null,
               keep: tuple[str, ...] = ("file_name", "line_no"), extra: tuple[Column, ...] = ()) -> DataFrame:
    """Type CSV lines (text columns named as in the header) by the rules of ``topic``.

    ``extra`` expressions over the raw text are carried along in the first projection.
    """
    names = E.TOPIC_COLUMNS[topic]
    origin = [c for c in keep if c in lines.columns]
    raw = lines.select(*origin, *extra, *[F.col(n).alias(_raw(n)) for n in names])
    carried = origin + [c for c in raw.columns if c not in origin and not c.startswith("_r_")]
    return _type_records(raw, topic, date_rule, carried)


def topic_messages(log: DataFrame, topic: str) -> DataFrame:
    """The messages of one topic, envelope columns only."""
    return log.filter(F.col("topic") == F.lit(topic)).select("topic", "partition", "offset", "timestamp", "value")


ARRIVAL_ORDER = ("timestamp", "partition", "offset")
