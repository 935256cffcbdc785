"""Evaluate expensive expressions once per row.

Catalyst pushes a filter below the projections that define the columns it
tests, substituting their definitions; a filter on a value derived from a
JSON parse then runs the parse again for every reference. A generator is a
boundary that filters are not pushed through, so columns produced by a
one-element ``inline`` are computed once per row and only referenced above.

The code generated for a generator is one method, and the JVM leaves large
methods uncompiled. So many columns are divided among several generators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns made by one generator.
TOGETHER = 8


def once(df: DataFrame, cols: dict[str, Column]) -> DataFrame:
    """``df`` with ``cols`` added, each evaluated exactly once per row."""
    named = [c.alias(n) for n, c in cols.items()]
    for k in range(0, len(named), TOGETHER):
        df = df.select("*", F.inline(F.array(F.struct(*named[k:k + TOGETHER]))))
    return df
