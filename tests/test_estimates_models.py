"""Approximate reports against exact answers, and models against held-out quality."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tillflow.plans import estimates as ES
from tillflow.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, data_root):
    return Layers(spark, os.path.join(data_root, "sf0.01"))


def test_daily_active_customers_within_ten_percent(layers):
    est = {r.SalesDate: (r.sales, r.active_est) for r in ES.approx_daily_active_customers(layers.sales).collect()}
    exact = layers.sales.filter(F.col("SalesDate").isNotNull()).groupBy("SalesDate").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("CustomerID").alias("d")).collect()
    assert len(est) == len(exact)
    for r in exact:
        sales, active = est[r.SalesDate]
        assert sales == r.n and abs(active - r.d) <= 0.1 * r.d


def test_distinct_customers_by_product_within_ten_percent(layers):
    enriched = layers.enriched_sales
    est = {r.ProductID: r.customers_est for r in ES.approx_distinct_customers_by_product(enriched).collect()}
    exact = enriched.filter(F.col("ProductID").isNotNull()).groupBy("ProductID").agg(
        F.count_distinct("CustomerID").alias("d")).collect()
    for r in exact:
        assert abs(est[r.ProductID] - r.d) <= 0.1 * r.d


def test_revenue_percentiles_are_values_with_bounded_rank_error(layers):
    enriched = layers.enriched_sales.filter(F.col("Revenue").isNotNull())
    values = {}
    for r in enriched.select("CategoryID", "Revenue").collect():
        values.setdefault(r.CategoryID, []).append(r.Revenue)
    for r in ES.approx_revenue_percentiles_by_category(enriched).collect():
        vals = values[r.CategoryID]
        n = len(vals)
        assert r.n == n
        shares = {x: sum(1 for y in vals if y <= x) / n for x in set(vals)}
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in shares
            # Blocks of equal revenues can make the bound unreachable; then
            # the value must be the best any value of the category achieves.
            best = min(abs(f - q) for f in shares.values())
            assert abs(shares[v] - q) <= max(0.01 + 1 / n, best) + 1e-12


def test_heavy_hitters_against_exact_counts(layers):
    sales = layers.sales.filter(F.col("ProductID").isNotNull())
    n = sales.count()
    exact = {r.ProductID: r.c for r in sales.groupBy("ProductID").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.ProductID: r.est_sales for r in ES.heavy_hitter_products(layers.sales).collect()}
    for pid, c in exact.items():
        if c >= 0.01 * n:
            assert pid in got
        if c < 0.009 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.001 * n


def test_stratified_sample_sizes(layers):
    enriched = layers.enriched_sales
    sample = ES.stratified_sales_sample(enriched)
    sizes = {r.CountryID: r.k for r in sample.groupBy("CountryID").agg(F.count(F.lit(1)).alias("k")).collect()}
    for r in enriched.groupBy("CountryID").agg(F.count(F.lit(1)).alias("n")).collect():
        k = sizes.get(r.CountryID, 0)
        assert abs(k - 0.01 * r.n) <= 3 * math.sqrt(0.01 * 0.99 * r.n) + 1
    again = {r.SalesID for r in ES.stratified_sales_sample(enriched).collect()}
    assert again == {r.SalesID for r in sample.collect()}


def _metrics(spark, path):
    return json.loads(spark.read.text(path).first()[0])
