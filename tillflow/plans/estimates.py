"""Approximate reports with bounded memory per group: distinct counts, percentiles, frequent products, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators import sketches as SK


def daily_customer_sketches(sales: DataFrame) -> DataFrame:
    """Per sale day: exact sales and a mergeable distinct-customer sketch."""
    return sales.filter(F.col("SalesDate").isNotNull()).groupBy("SalesDate").agg(
        F.count(F.lit(1)).alias("sales"), SK.distinct_sketch("CustomerID").alias("customers_sketch"))


def approx_daily_active_customers(sales: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per day (sketches merge into weeks or months)."""
    daily = daily_customer_sketches(sales)
    return daily.select("SalesDate", "sales", SK.sketch_estimate("customers_sketch").alias("active_est"))


def roll_up_active_customers(daily: DataFrame, unit: str = "week") -> DataFrame:
    """Distinct customers per week or month from the daily sketches, without the raw sales."""
    return daily.groupBy(F.date_trunc(unit, "SalesDate").cast("date").alias("period")).agg(
        F.sum("sales").alias("sales"), SK.sketch_estimate(SK.merge_sketches("customers_sketch")).alias("active_est"))


def approx_distinct_customers_by_product(enriched: DataFrame) -> DataFrame:
    """Per product: exact sales and estimated distinct customers."""
    return enriched.filter(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("sales"),
        SK.sketch_estimate(SK.distinct_sketch("CustomerID")).alias("customers_est"))


QUANTILES = (("p50", 0.5), ("p90", 0.9), ("p99", 0.99))


def approx_revenue_percentiles_by_category(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per sale in each category.

    ``percentile_approx`` keeps a bounded summary per group and returns a value
    ``a`` that occurs in the data. Revenues repeat a lot (one price and
    quantity per product), so the share of values at or below ``a`` can
    overshoot the target by the size of a block of equal values. A second
    grouped pass counts, per category, the values below and at or below
    ``a`` and finds the largest value below ``a``; the answer is whichever of
    the two has its share nearer the target.
    """
    rows = enriched.filter(F.col("Revenue").isNotNull()).select("CategoryID", "Revenue")
    first = rows.groupBy("CategoryID").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("Revenue", [q for _, q in QUANTILES], accuracy).alias("a"),
    )
    # One row per category: small, and bounded by the category dimension.
    cand = first.select("CategoryID", "n", *[F.col("a")[i].alias(f"a_{name}") for i, (name, _) in enumerate(QUANTILES)])
    joined = rows.join(F.broadcast(cand), rows.CategoryID.eqNullSafe(cand.CategoryID)).drop(cand.CategoryID)
    aggs = []
    for name, _ in QUANTILES:
        a = F.col(f"a_{name}")
        aggs += [
            F.count_if(F.col("Revenue") <= a).alias(f"le_{name}"),
            F.count_if(F.col("Revenue") < a).alias(f"lt_{name}"),
            F.max(F.when(F.col("Revenue") < a, F.col("Revenue"))).alias(f"b_{name}"),
        ]
    second = joined.groupBy("CategoryID").agg(F.first("n").alias("n"),
                                             *[F.first(f"a_{name}").alias(f"a_{name}") for name, _ in QUANTILES],
                                             *aggs)
    picked = []
    for name, q in QUANTILES:
        n = F.col("n")
        miss_a = F.abs(F.col(f"le_{name}") / n - F.lit(q))
        miss_b = F.abs(F.col(f"lt_{name}") / n - F.lit(q))
        use_b = F.col(f"b_{name}").isNotNull() & (miss_b < miss_a)
        picked.append(F.when(use_b, F.col(f"b_{name}")).otherwise(F.col(f"a_{name}")).cast("decimal(38,6)").alias(name))
    return second.select("CategoryID", "n", *picked)


def heavy_hitter_products(sales: DataFrame, min_share: float = 0.01, max_error_share: float = 0.001) -> DataFrame:
    """Products with at least ``min_share`` of all sales, from one bounded-memory pass."""
    hitters = SK.frequent_items(sales.filter(F.col("ProductID").isNotNull()), "ProductID", min_share,
                                max_error_share)
    return hitters.select(F.col("ProductID").cast("int").alias("ProductID"), F.col("est_count").alias("est_sales"))


def stratified_sales_sample(enriched: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of sales, the same fraction of every customer country.

    Each sale is kept when a hash of its SalesID and the seed falls below the
    fraction, independently of every other column, so each country stratum
    is sampled at the same rate and the sample is the same on every run.
    """
    return SK.hash_sample(enriched, "SalesID", fraction, seed).select("SalesID", "CountryID", "SalesDate", "Revenue")
