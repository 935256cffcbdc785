"""Silver layer: typed, validated, one row per key, keys kept.

Each builder takes the raw (bronze) rows of one input and returns the silver
table. Row filters come before the choice of a winner per key, and winners are
chosen with map-side-combining aggregates (see ``operators.cleaning``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow import entities as E
from tillflow.functions.parse import (
    blank_to_null,
    date_with_fallback,
    decimal_or_null,
    int_or_null,
    is_int_text,
    is_optional_int_text,
)
from tillflow.functions.text import full_name, title_case
from tillflow.operators.cleaning import data_lines, first_per_key, last_per_key
from tillflow.plans import messages as M

LATEST_LINE = ("file_name", "line_no")


def silver_countries(lines: DataFrame) -> DataFrame:
    """Complete lines with an integer id; trimmed; codes upper-cased; last line per id wins."""
    kept = data_lines(lines).filter(
        F.col("CountryID").isNotNull() & F.col("CountryName").isNotNull()
        & F.col("CountryCode").isNotNull() & is_int_text(F.col("CountryID"))
    )
    typed = kept.select(
        int_or_null(F.col("CountryID")).alias("CountryID"),
        F.trim("CountryName").alias("CountryName"),
        F.upper(F.trim("CountryCode")).alias("CountryCode"),
        "file_name", "line_no",
    )
    return last_per_key(typed, ["CountryID"], LATEST_LINE).select("CountryID", "CountryName", "CountryCode")


def silver_cities(rows: DataFrame) -> DataFrame:
    """Every city id kept; names trimmed and title-cased; zip codes kept as text."""
    zipcode = F.trim("Zipcode")
    return rows.select(
        F.col("CityID").cast("bigint").alias("CityID"),
        title_case(F.trim("CityName")).alias("CityName"),
        F.when(zipcode != F.lit(""), zipcode).alias("Zipcode"),
        F.col("CountryID").cast("bigint").alias("CountryID"),
    )


def silver_categories(rows: DataFrame) -> DataFrame:
    """One row per CategoryID with a trimmed, title-cased name; the smallest name wins ties."""
    name = F.trim("CategoryName")
    cleaned = rows.filter(F.col("CategoryID").isNotNull() & name.isNotNull() & (name != F.lit(""))).select(
        F.col("CategoryID").cast("bigint").alias("CategoryID"), title_case(name).alias("CategoryName"),
    )
    return cleaned.groupBy("CategoryID").agg(F.min("CategoryName").alias("CategoryName"))


def silver_customers(lines: DataFrame) -> DataFrame:
    """Valid ids, an address required, full name built, one row per customer, latest line winning."""
    kept = data_lines(lines).filter(
        is_int_text(F.col("CustomerID")) & F.col("Address").isNotNull() & (F.col("Address") != F.lit(""))
    )
    typed = kept.select(
        int_or_null(F.col("CustomerID")).alias("CustomerID"),
        full_name("FirstName", F.coalesce(F.col("MiddleInitial"), F.lit("X")), "LastName").alias("FullName"),
        int_or_null(F.col("CityID")).alias("CityID"),
        "Address", "file_name", "line_no",
    )
    return last_per_key(typed, ["CustomerID"], LATEST_LINE).select("CustomerID", "FullName", "CityID", "Address")


def silver_employees(lines: DataFrame) -> DataFrame:
    """Typed staff lines, dates parsed with a fallback, title-cased names, latest line per id."""
    kept = data_lines(lines).filter(is_int_text(F.col("EmployeeID")) & is_optional_int_text(F.col("CityID")))
    typed = kept.select(
        int_or_null(F.col("EmployeeID")).alias("EmployeeID"),
        title_case(full_name("FirstName", "MiddleInitial", "LastName")).alias("FullName"),
        date_with_fallback(F.col("BirthDate")).alias("BirthDate"),
        "Gender",
        blank_to_null(int_or_null(F.col("CityID")), F.col("CityID")).alias("CityID"),
        date_with_fallback(F.col("HireDate")).alias("HireDate"),
        "file_name", "line_no",
    )
    cols = ["EmployeeID", "FullName", "BirthDate", "Gender", "CityID", "HireDate"]
    return last_per_key(typed, ["EmployeeID"], LATEST_LINE).select(*cols)


def snapshot_date(path_col: str = "file_name"):
    return F.regexp_extract(F.col(path_col), E.PRODUCT_SNAPSHOT_RE, 1)


def latest_snapshot(product_lines: DataFrame) -> str:
    """The greatest snapshot date among the product files (one scalar)."""
    return product_lines.select(snapshot_date().alias("d")).filter(F.col("d") != "").agg(F.max("d")).first()[0]


def snapshot_lines(product_lines: DataFrame, snapshot: str) -> DataFrame:
    """The lines of one product snapshot folder."""
    return product_lines.filter(F.col("file_name").startswith(f"products/{snapshot}/"))


SILVER_PRODUCT_COLUMNS = [
    "ProductID", "ProductName", "Price", "CategoryID", "Class", "ModifyDate", "Resistant", "IsAllergic",
    "VitalityDays",
]


def silver_products_of_snapshot(lines: DataFrame) -> DataFrame:
    """Silver products from the lines of one snapshot: valid lines, last line per id."""
    # Name and price come from the raw text: the name trimmed and title-cased,
    # the price rounded half up to cents.
    typed = M.type_lines(
        data_lines(lines), E.PRODUCTS_TOPIC,
        extra=(title_case(F.trim("ProductName")).alias("_name"), decimal_or_null(F.col("Price"), 12, 2).alias("_price")),
    ).filter(F.col("reject_reason").isNull())
    shaped = typed.select(
        "ProductID", F.col("_name").alias("ProductName"), F.col("_price").alias("Price"), "CategoryID", "Class",
        "ModifyDate", "Resistant", "IsAllergic", "VitalityDays", "file_name", "line_no",
    )
    return last_per_key(shaped, ["ProductID"], LATEST_LINE).select(*SILVER_PRODUCT_COLUMNS)


def silver_products(product_lines: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Silver products from the latest (or the given) snapshot."""
    snapshot = snapshot or latest_snapshot(product_lines)
    return silver_products_of_snapshot(snapshot_lines(product_lines, snapshot))


def sales_export_lines(sales_lines: DataFrame) -> DataFrame:
    """Data lines of the store's sales export files (``sales/*.csv``, case-sensitive)."""
    return data_lines(sales_lines.filter(F.col("file_name").rlike(E.SALES_EXPORT_FILE_RE)))


SILVER_SALES_COLUMNS = [c.name for c in E.SALES_TYPED.fields] + ["source"]


def sales_candidates(topic_log: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Valid sales from the stream and the batch export, with an order that ranks the stream first."""
    typed_cols = [c.name for c in E.SALES_TYPED.fields]
    stream = M.type_messages(M.topic_messages(topic_log, E.SALES_TOPIC), E.SALES_TOPIC, date_with_fallback)
    stream = stream.filter(F.col("reject_reason").isNull()).select(
        *typed_cols, F.lit("stream").alias("source"),
        F.struct(F.lit(0).alias("rank"), F.col("timestamp").alias("ts"), F.col("partition").alias("p"),
                 F.col("offset").alias("o"), F.lit(None).cast("string").alias("f"),
                 F.lit(None).cast("bigint").alias("l")).alias("_order"),
    )
    batch = M.type_lines(sales_export_lines(sales_lines), E.SALES_TOPIC, date_with_fallback)
    batch = batch.filter(F.col("reject_reason").isNull()).select(
        *typed_cols, F.lit("batch").alias("source"),
        F.struct(F.lit(1).alias("rank"), F.lit(None).cast("timestamp").alias("ts"),
                 F.lit(None).cast("int").alias("p"), F.lit(None).cast("bigint").alias("o"),
                 F.col("file_name").alias("f"), F.col("line_no").alias("l")).alias("_order"),
    )
    return stream.unionByName(batch)


def silver_sales(topic_log: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """One row per SalesID: the stream beats the batch export; the earliest candidate wins."""
    candidates = sales_candidates(topic_log, sales_lines)
    return first_per_key(candidates, ["SalesID"], ["_order"]).select(*SILVER_SALES_COLUMNS)
