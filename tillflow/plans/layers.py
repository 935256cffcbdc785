"""The medallion layers over one folder of raw inputs.

``Layers`` builds each silver table lazily from the raw inputs, once per
instance, and writes tables to a lake folder. Writing a table and reading it
back also cuts the lineage for the jobs that build on it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans import carts as C
from tillflow.plans import silver as S
from tillflow.plans.enrich import enrich_sales, price_sales
from tillflow.plans.raw import RawTables


class Layers:
    def __init__(self, spark: SparkSession, raw_root: str):
        self.spark = spark
        self.raw = RawTables(spark, raw_root)

    @cached_property
    def countries(self) -> DataFrame:
        return S.silver_countries(self.raw.countries_csv)

    @cached_property
    def cities(self) -> DataFrame:
        return S.silver_cities(self.raw.city_rows)

    @cached_property
    def categories(self) -> DataFrame:
        return S.silver_categories(self.raw.category_rows)

    @cached_property
    def customers(self) -> DataFrame:
        return S.silver_customers(self.raw.customers_csv)

    @cached_property
    def employees(self) -> DataFrame:
        return S.silver_employees(self.raw.employees_csv)

    @cached_property
    def products(self) -> DataFrame:
        return S.silver_products(self.raw.products_csv)

    @cached_property
    def sales(self) -> DataFrame:
        return S.silver_sales(self.raw.topic_log, self.raw.sales_csv)

    @cached_property
    def cart_lines(self) -> DataFrame:
        return C.silver_cart_lines(self.raw.cart_pages)

    @cached_property
    def priced_sales(self) -> DataFrame:
        return price_sales(self.sales, self.products, self.categories)

    @cached_property
    def enriched_sales(self) -> DataFrame:
        return enrich_sales(self.sales, self.products, self.categories, self.employees, self.customers,
                            self.cities, self.countries)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


SILVER_TABLES = ("countries", "cities", "categories", "customers", "employees", "products", "sales", "cart_lines")


def medallion_refresh(spark: SparkSession, raw_root: str, lake_root: str) -> dict[str, DataFrame]:
    """Write the silver tables, then the enriched sales and gold tables built from the written silver.

    Each layer is read back from the lake before the next is built, so every
    table is computed once and the lineage of the gold jobs starts at stored
    silver files rather than at the raw inputs.
    """
    from tillflow.plans import gold as G

    built = Layers(spark, raw_root)
    silver = {name: write_table(getattr(built, name), f"{lake_root}/silver/{name}") for name in SILVER_TABLES}
    enriched = write_table(
        enrich_sales(silver["sales"], silver["products"], silver["categories"], silver["employees"],
                     silver["customers"], silver["cities"], silver["countries"]),
        f"{lake_root}/gold/enriched_sales")
    gold = {
        "monthly_sales_trend": G.monthly_sales_trend(enriched),
        "product_performance": G.product_performance(enriched),
        "employee_metrics": G.employee_metrics(enriched),
        "customer_metrics": G.customer_metrics(enriched),
        "customer_distribution": G.customer_distribution(silver["customers"], silver["cities"], silver["countries"]),
    }
    out = {f"silver_{k}": v for k, v in silver.items()}
    out["enriched_sales"] = enriched
    for name, df in gold.items():
        out[name] = write_table(df, f"{lake_root}/gold/{name}")
    return out
