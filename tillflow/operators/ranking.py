"""Global ranks without a single-partition window.

``count_below`` gives, for every row, how many rows have a strictly smaller
value. A window ordered over the whole table would run in one task; instead
the distinct values (with their row counts) are cut into value ranges at
approximate quantiles, counted per range, and each value's count is the rows
in all lower ranges plus the rows below it within its own range. Only the
range boundaries (a few numbers) and the per-range totals (one row per range)
are small; everything else stays distributed, and a value shared by many rows
is one row of the distinct-value table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(value: Column, cuts: list[float]) -> Column:
    if not cuts:
        return F.lit(0)
    bounds = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(bounds, lambda b: b <= value.cast("double")))


def count_below(df: DataFrame, value: str, out: str = "below", ranges: int = 64) -> DataFrame:
    """``df`` with ``out``: the number of rows whose ``value`` is strictly smaller (NULLs not counted)."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.select(F.col(value).cast("double").alias("_v")).approxQuantile("_v", probs, 0.001)))
    bucketed = counts.withColumn("_b", _bucket(F.col(value), cuts))
    within = Window.partitionBy("_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.withColumn("_in", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = bucketed.groupBy("_b").agg(F.sum("_n").alias("_t"))
    # One row per range: a cumulative sum over at most ``ranges`` rows.
    offsets = totals.withColumn(
        "_off", F.coalesce(F.sum("_t").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)),
    ).select("_b", "_off")
    below = ranked.join(F.broadcast(offsets), "_b").select(value, (F.col("_off") + F.col("_in")).alias(out))
    return df.join(below, value, "left")
