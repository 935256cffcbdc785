"""Gold layer: reporting tables over the enriched sales and the silver dimensions.

All of them are grouped aggregates, which Spark computes with a partial
(map-side) aggregate before the shuffle, so a hot key costs one partial row
per task. Ranking windows run over already aggregated rows (one per product
or salesperson), never over raw sales.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _sums() -> list:
    return [
        F.count(F.lit(1)).alias("sales"),
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("Revenue").cast("decimal(38,6)").alias("revenue"),
    ]


def month_of(c: str = "SalesDate"):
    return F.trunc(F.col(c), "month")


def monthly_sales_trend(enriched: DataFrame) -> DataFrame:
    """Sales count, units and revenue per calendar month (given as its first day)."""
    return (
        enriched.filter(F.col("SalesDate").isNotNull())
        .groupBy(month_of().alias("month"))
        .agg(*_sums())
    )


def product_performance(enriched: DataFrame) -> DataFrame:
    """Units and revenue per product, dense-ranked by revenue within its category."""
    per_product = (
        enriched.filter(F.col("ProductID").isNotNull())
        .groupBy("ProductID")
        .agg(
            F.max("CategoryID").alias("CategoryID"),
            F.sum("Quantity").cast("bigint").alias("units"),
            F.sum("Revenue").cast("decimal(38,6)").alias("revenue"),
        )
    )
    by_category = Window.partitionBy("CategoryID").orderBy(F.col("revenue").desc_nulls_last())
    return per_product.withColumn("revenue_rank", F.dense_rank().over(by_category).cast("int")).select(
        "ProductID", "CategoryID", "units", "revenue", "revenue_rank",
    )


def top_products_per_category(performance: DataFrame, top: int = 10) -> DataFrame:
    """The best-selling products by revenue per category; ties share a rank and are all kept."""
    return performance.filter(F.col("revenue").isNotNull() & (F.col("revenue_rank") <= top)).select(
        "CategoryID", "ProductID", "revenue", "revenue_rank",
    )


def employee_metrics(enriched: DataFrame) -> DataFrame:
    """Per salesperson: number of sales, distinct customers and revenue."""
    return (
        enriched.filter(F.col("SalesPersonID").isNotNull())
        .groupBy("SalesPersonID")
        .agg(
            F.max("EmployeeName").alias("EmployeeName"),
            F.count(F.lit(1)).alias("sales"),
            F.count_distinct("CustomerID").alias("customers"),
            F.sum("Revenue").cast("decimal(38,6)").alias("revenue"),
        )
    )


def customer_metrics(enriched: DataFrame) -> DataFrame:
    """Per customer: distinct transactions, units, revenue, first and last purchase."""
    return (
        enriched.filter(F.col("CustomerID").isNotNull())
        .groupBy("CustomerID")
        .agg(
            F.max("CustomerName").alias("CustomerName"),
            F.count("SalesID").alias("transactions"),
            F.sum("Quantity").cast("bigint").alias("units"),
            F.sum("Revenue").cast("decimal(38,6)").alias("revenue"),
            F.min("SalesDate").alias("first_purchase"),
            F.max("SalesDate").alias("last_purchase"),
        )
    )


def customer_distribution(customers: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """Number and share of customers per (country, city); unknown ids form NULL groups."""
    city = cities.select(F.col("CityID").alias("_city"), F.col("CityName").alias("_city_name"),
                         F.col("CountryID").alias("_country_ref"))
    country = countries.select(F.col("CountryID").cast("bigint").alias("_country"),
                               F.col("CountryName").alias("_country_name"))
    placed = (
        customers.select("CustomerID", "CityID")
        .join(city, F.col("CityID").cast("bigint") == F.col("_city"), "left")
        .join(country, F.col("_country_ref") == F.col("_country"), "left")
        .select(
            F.col("_country").alias("CountryID"), F.col("_country_name").alias("CountryName"),
            F.col("_city").alias("CityID"), F.col("_city_name").alias("CityName"),
        )
    )
    counts = placed.groupBy("CountryID", "CityID").agg(
        F.max("CountryName").alias("CountryName"), F.max("CityName").alias("CityName"),
        F.count(F.lit(1)).alias("customers"),
    )
    # One row per (country, city) pair: bounded by the number of cities.
    per_country = Window.partitionBy("CountryID")
    overall = Window.partitionBy()
    return counts.select(
        "CountryID", "CountryName", "CityID", "CityName", "customers",
        (F.col("customers") / F.sum("customers").over(per_country)).alias("share_of_country"),
        (F.col("customers") / F.sum("customers").over(overall)).alias("share_of_total"),
    )


def daily_revenue_by_country(enriched: DataFrame) -> DataFrame:
    """Daily number of sales and revenue per customer country (NULL country a group of its own)."""
    return (
        enriched.filter(F.col("SalesDate").isNotNull())
        .groupBy("SalesDate", "CountryID")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("Revenue").cast("decimal(38,6)").alias("revenue"))
    )


def revenue_cube(enriched: DataFrame) -> DataFrame:
    """Totals over all subsets of (CountryID, CategoryID, month); ``rolled_up`` marks totalled dimensions.

    Sales are summed per full combination first, so only those sums are repeated for the subsets.
    """
    return (
        enriched.filter(F.col("SalesDate").isNotNull())
        .groupBy("CountryID", "CategoryID", month_of().alias("month"))
        .agg(*_sums())
        .cube("CountryID", "CategoryID", "month")
        .agg(F.grouping_id().cast("int").alias("rolled_up"), F.sum("sales").alias("sales"),
             F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"))
        .select("rolled_up", "CountryID", "CategoryID", "month", "sales", "units", "revenue")
    )


def salesperson_monthly_rank(enriched: DataFrame) -> DataFrame:
    """Monthly leaderboard: rank of each salesperson by revenue within the month (ties leave gaps)."""
    monthly = (
        enriched.filter(F.col("SalesDate").isNotNull() & F.col("SalesPersonID").isNotNull())
        .groupBy(month_of().alias("month"), "SalesPersonID")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("Revenue").cast("decimal(38,6)").alias("revenue"))
    )
    in_month = Window.partitionBy("month").orderBy(F.col("revenue").desc_nulls_last())
    return monthly.withColumn("month_rank", F.rank().over(in_month).cast("int"))


def discount_depth_by_category(enriched: DataFrame) -> DataFrame:
    """How often and how deeply each category is discounted, and its revenue."""
    return enriched.groupBy("CategoryID").agg(
        F.count(F.lit(1)).alias("sales"),
        (F.count_if(F.col("Discount") > 0) / F.count(F.lit(1))).alias("discounted_share"),
        F.avg(F.col("Discount").cast("double")).alias("avg_discount"),
        F.sum("Revenue").cast("decimal(38,6)").alias("revenue"),
    )


def employee_tenure_by_city(employees: DataFrame, cities: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Headcount, mean age and mean tenure in years per city; unknown cities form a NULL group."""
    city = cities.select(F.col("CityID").alias("_city"), F.col("CityName").alias("_name"))
    day = F.lit(as_of.isoformat()).cast("date")
    placed = employees.join(city, F.col("CityID").cast("bigint") == F.col("_city"), "left")
    return placed.groupBy(F.col("_city").alias("CityID")).agg(
        F.max("_name").alias("CityName"),
        F.count(F.lit(1)).alias("employees"),
        F.avg(F.datediff(day, F.col("BirthDate")) / F.lit(365.25)).alias("avg_age_years"),
        F.avg(F.datediff(day, F.col("HireDate")) / F.lit(365.25)).alias("avg_tenure_years"),
    )
