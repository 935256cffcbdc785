"""Text clean-up expressions: title case, full names, codes and trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _capitalise_word(word: Column) -> Column:
    first = F.substring(word, 1, 1)
    upper_first = F.upper(first)
    # A character whose upper case is more than one character (such as the
    # German sharp s) is left as it is rather than expanded.
    head = F.when(F.length(upper_first) == 1, upper_first).otherwise(first)
    return F.concat(head, F.lower(word.substr(F.lit(2), F.length(word))))


def title_case(c: Column) -> Column:
    """Upper-case the first character and every character after a space.

    All other characters are lower-cased, and white space is kept as it is, so
    ``mc-DONALD  x`` becomes ``Mc-donald  X``: hyphens and apostrophes do not
    start a word. Built from native higher-order functions so it stays inside
    whole-stage code generation.
    """
    return F.array_join(F.transform(F.split(c, " ", -1), _capitalise_word), " ")


def full_name(*parts: Column | str) -> Column:
    """Join name parts with single spaces, skipping NULLs (``''`` is kept)."""
    return F.concat_ws(" ", *[F.col(p) if isinstance(p, str) else p for p in parts])


def strip_white(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def is_blank(c: Column) -> Column:
    """True for NULL or the empty text."""
    return c.isNull() | (c == F.lit(""))


def normalise_key_text(c: Column) -> Column:
    """Lower-case and keep only Unicode letters and digits, for fuzzy matching."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")
