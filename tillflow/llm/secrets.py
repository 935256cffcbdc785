"""Find secrets in texts: by known forms, and by how random a token looks.

Known forms are assignments to password-like names, cloud access keys and long
hexadecimal runs. Other keys have no form, but they are random strings. Each long
token is read in the narrowest encoding that holds it (hexadecimal, lower-case
letters with digits, or base 64), and three tests compare it with a uniform draw from that
alphabet: the chi-squared test of character counts, the runs test, and the
correlation of neighbours. A token counts as random if its largest deviation is one that
random strings of its length and alphabet stay within, but for one in a hundred. So the verdict
on a token depends on that token alone.

Everything is made of built-in functions: no Python runs on the executors.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.projection import once

#: Share of random strings that must be found.
FOUND_SHARE = 0.99
#: Shorter tokens are not tested. From the second length on, the limit stays the same.
LEAST_LENGTH, LAST_LENGTH = 20, 64

KINDS = ("assign", "access", "hex", "random")

_ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = "AKIA[A-Z0-9]{16,}"
_HEX = "[0-9a-f]{24,}"
_TOKEN = f"[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}={{0,2}}"
_ENCODINGS = (("^[0-9a-f]+$", "0123456789abcdef"), ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
              ("", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/"))

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"


def _located(text: Column, pattern: str, kind: int, group: int = 0) -> Column:
    """Every match in order, with its place in code points; ``value`` is the given group of it."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # The text after the last match has no match beside it.
    return F.aggregate(F.filter(parts, lambda p: p["match"].isNotNull()), first, add, lambda done: done["spans"])


def known_forms(text: Column) -> Column:
    """Spans of the known forms, by start and then kind."""
    none = F.array().cast(_SPANS)
    lower = F.lower(text)
    named = lower.contains(_ASSIGN_WORDS[0])
    for word in _ASSIGN_WORDS[1:]:
        named = named | lower.contains(word)
    assigned = F.filter(_located(text, _ASSIGN, 0, 2), lambda s: F.length(s["value"]) >= 6)
    return F.array_sort(F.concat(
        F.when(named, assigned).otherwise(none),
        F.when(text.contains("AKIA"), _located(text, _ACCESS, 1)).otherwise(none),
        F.when(text.rlike(_HEX), _located(text, _HEX, 2)).otherwise(none)))


def _statistics(codes: Column, size: int) -> Column:
    """Largest deviation of a list of character codes from uniform draws of 1 to ``size``."""
    n = F.size(codes).cast("double")
    ordered = F.array_sort(codes)
    # Sum of squared character counts: each code adds its run length in the sorted list, built up step by step.
    first = F.struct(F.lit(0).alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("squares"))

    def count(done: Column, code: Column) -> Column:
        run = F.when(done["last"] == code, done["run"] + 1).otherwise(1)
        return F.struct(code.alias("last"), run.alias("run"), (done["squares"] + 2 * run - 1).alias("squares"))

    squares = F.aggregate(ordered, first, count, lambda done: done["squares"])
    uniformity = (squares * size / n - n - (size - 1)) / (2.0 * (size - 1)) ** 0.5
    middle = (size + 1) / 2.0
    start = F.struct(F.lit(0.0).alias("last"), F.lit(0.0).alias("runs"), F.lit(0.0).alias("product"))

    def pair(done: Column, code: Column) -> Column:
        value = code - middle
        return F.struct(value.alias("last"), (done["runs"] + F.when(done["last"] * value < 0, 1.0).otherwise(0.0)).alias("runs"),
                        (done["product"] + done["last"] * value).alias("product"))

    pairs = F.aggregate(codes, start, pair)
    runs = F.abs(pairs["runs"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    correlation = F.abs(pairs["product"]) / (F.sqrt(n - 1) * (size * size - 1) / 12.0)
    return F.greatest(uniformity, runs, correlation)


@lru_cache(maxsize=None)
def _limits(size: int) -> list[float]:
    """Deviation that random strings over ``size`` characters stay within, for each length from the least to the last."""
    rng, draws, limits = np.random.default_rng(size), 4_000, []
    for n in range(LEAST_LENGTH, LAST_LENGTH + 1):
        codes = rng.integers(0, size, (draws, n))
        counts = np.bincount((codes + size * np.arange(draws)[:, None]).ravel(), minlength=size * draws).reshape(draws, size)
        uniformity = ((counts ** 2).sum(axis=1) * size / n - n - (size - 1)) / (2.0 * (size - 1)) ** 0.5
        values = codes - (size - 1) / 2
        products = values[:, 1:] * values[:, :-1]
        runs = np.abs((products < 0).sum(axis=1) - (n - 1) / 2) / ((n - 1) / 4) ** 0.5
        correlation = np.abs(products.sum(axis=1)) / ((n - 1) ** 0.5 * (size * size - 1) / 12)
        limits.append(float(np.quantile(np.maximum(np.maximum(uniformity, runs), correlation), FOUND_SHARE)))
    return limits


def looks_random(token: Column) -> Column:
    """Whether a token deviates no more from uniform draws in its encoding than random strings do."""
    bare = F.translate(token, "-_=", "+/")  # URL-safe base 64 writes - and _ for + and /
    place = F.least(F.length(bare), F.lit(LAST_LENGTH)) - LEAST_LENGTH + 1
    out = None
    for form, alphabet in _ENCODINGS:
        codes = F.transform(F.split(bare, ""), lambda c: F.instr(F.lit(alphabet), c))
        limits = F.array(*map(F.lit, _limits(len(alphabet))))
        found = _statistics(codes, len(alphabet)) <= F.element_at(limits, place)
        out = F.when(bare.rlike(form), found) if out is None else out.when(bare.rlike(form), found)
    return out


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the secrets of every whole text.

    Returns the columns of ``docs`` (``text`` included) with ``base``, the spans of the known
    forms, and ``spans``, those and the random tokens that touch none of them: arrays of (start, kind, end, value),
    by start, in code points, ``kind`` an index into ``KINDS``. A NULL text has none.
    Rows are kept one for one; columns of these names are replaced.
    """
    docs = docs.drop(*(c for c in ("base", "spans", "_tokens") if c != text))
    value = F.coalesce(F.col(text), F.lit(""))
    found = once(docs, {"base": known_forms(value), "_tokens": F.when(value.rlike(_TOKEN), _located(value, _TOKEN, 3))})
    free = F.filter("_tokens", lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]") & ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))  # numbers or letters alone are no keys
    added = F.filter(free, lambda s: looks_random(s["value"]))
    return once(found, {"spans": F.array_sort(F.concat("base", F.coalesce(added, F.array().cast(_SPANS))))}).drop("_tokens")


def listed(spans: Column) -> Column:
    """Spans as text: "kind:start:end", joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by "[secret]"; spans that overlap are replaced as one."""
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(done: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= done["at"], F.concat(
            F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit("[secret]"))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["done"], gap).alias("done"))

    rest = F.aggregate(spans, first, add)
    return F.when(F.size(spans) > 0, F.concat(rest["done"], F.substring(text, rest["at"] + 1, F.length(text)))).otherwise(text)
