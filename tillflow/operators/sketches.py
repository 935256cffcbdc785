"""Small-memory summaries: distinct counts, frequent items and reproducible samples.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``); the sketches
  merge, so daily sketches roll up into weeks and months without the raw rows.
* Frequent items use the built-in sketch of a bounded number of counters.
* Samples include a row when a hash of its key and a seed falls below the
  fraction, so inclusion depends on the key and seed only and is repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch precision: 2^12 registers, a relative standard error near 1.6%.
HLL_LG_K = 12


def distinct_sketch(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """A mergeable HyperLogLog sketch of the distinct non-NULL values of ``c``."""
    return F.hll_sketch_agg(c, lg_k)


def sketch_estimate(sketch: Column | str) -> Column:
    """The distinct-count estimate of a sketch, 0.0 for an empty one."""
    return F.coalesce(F.hll_sketch_estimate(sketch).cast("double"), F.lit(0.0))


def merge_sketches(sketch: Column | str) -> Column:
    """Union of sketches within a group (for example days into weeks)."""
    return F.hll_union_agg(sketch)


def frequent_items(df: DataFrame, key: str, min_share: float, max_error_share: float) -> DataFrame:
    """Items holding at least ``min_share`` of the non-NULL rows, with estimated counts.

    One pass: a frequent-items sketch tracks enough items that every estimate is
    off by less than half of ``max_error_share`` of the rows, and the rows are counted beside it. An item
    is reported when its estimate reaches ``min_share - max_error_share / 2``,
    so all items at ``min_share`` are reported and none below
    ``min_share - max_error_share``.
    """
    most = int(1 / (min_share - max_error_share)) + 1
    tracked = max(most, int(8 / max_error_share))
    found = df.filter(F.col(key).isNotNull()).agg(
        F.expr(f"approx_top_k({key}, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("n", F.inline("top")).filter(
        F.col("count") >= (min_share - max_error_share / 2) * F.col("n")).select(
        F.col("item").alias(key), F.col("count").cast("double").alias("est_count"))


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows whose key hashes (with the seed) below ``fraction``; repeatable and key-determined."""
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 40)).cast("double") / F.lit(float(1 << 40)))
    return df.filter(u < F.lit(fraction))
