"""Sales enriched with their product, category, salesperson, customer, city and country.

The snowflake dimensions are flattened first (products with categories,
customers with cities and countries), so the large sales side takes part in
three left joins instead of six. Each dimension has one row per key, so no
sale is lost or repeated. Join strategy is left to adaptive execution: sides
measured below the broadcast limit are broadcast at run time, larger ones are
shuffled, and a hot key on the sales side is split by skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.parse import discount_decimal

ENRICHED_COLUMNS = [
    "SalesID", "SalesDate", "Quantity", "Discount", "Price", "Revenue", "ProductID", "ProductName",
    "CategoryID", "CategoryName", "SalesPersonID", "EmployeeName", "CustomerID", "CustomerName", "CityID",
    "CityName", "CountryID", "CountryName",
]


def revenue(quantity: Column, price: Column, discount: Column) -> Column:
    """Quantity x Price x (1 - Discount), exact in decimal; a NULL discount counts as 0."""
    gross = quantity.cast("decimal(10,0)") * price
    net = gross * (F.lit(1).cast("decimal(1,0)") - F.coalesce(discount, F.lit(0).cast("decimal(6,4)")))
    return F.when(quantity.isNotNull() & price.isNotNull(), net.cast("decimal(38,6)"))


def product_dimension(products: DataFrame, categories: DataFrame) -> DataFrame:
    """ProductID with name, price, category id and category name."""
    cats = categories.select(F.col("CategoryID").alias("_cat"), "CategoryName")
    return products.select("ProductID", "ProductName", "Price", "CategoryID").join(
        cats, F.col("CategoryID").cast("bigint") == F.col("_cat"), "left"
    ).drop("_cat")


def customer_dimension(customers: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """CustomerID with name, city and country."""
    city = cities.select(F.col("CityID").alias("_city"), "CityName", F.col("CountryID").alias("_country_ref"))
    country = countries.select(F.col("CountryID").cast("bigint").alias("_country"), "CountryName")
    geo = (
        customers.select("CustomerID", F.col("FullName").alias("CustomerName"), "CityID")
        .join(city, F.col("CityID").cast("bigint") == F.col("_city"), "left")
        .join(country, F.col("_country_ref") == F.col("_country"), "left")
    )
    return geo.select(
        "CustomerID", "CustomerName", "CityID", "CityName", F.col("_country_ref").alias("CountryID"), "CountryName",
    )


def price_sales(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per sale with its product, category and Revenue: all that reports on products and months need."""
    discount = discount_decimal(F.col("Discount"))
    return sales.join(product_dimension(products, categories), "ProductID", "left").select(
        "SalesID", "SalesDate", "Quantity", discount.alias("Discount"), "Price",
        revenue(F.col("Quantity"), F.col("Price"), discount).alias("Revenue"),
        "ProductID", "ProductName", "CategoryID", "CategoryName", "SalesPersonID", "CustomerID",
    )


def with_staff(sales: DataFrame, employees: DataFrame) -> DataFrame:
    """Add the salesperson's name."""
    staff = employees.select(F.col("EmployeeID").alias("SalesPersonID"), F.col("FullName").alias("EmployeeName"))
    return sales.join(staff, "SalesPersonID", "left")


def enrich_sales(sales: DataFrame, products: DataFrame, categories: DataFrame, employees: DataFrame,
                 customers: DataFrame, cities: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per sale with its attributes and Revenue; unmatched keys give NULL attributes."""
    joined = with_staff(price_sales(sales, products, categories), employees).join(
        customer_dimension(customers, cities, countries), "CustomerID", "left")
    return joined.withColumns({"CityID": F.col("CityID").cast("int"), "CountryID": F.col("CountryID").cast("bigint")}).select(
        *ENRICHED_COLUMNS)
