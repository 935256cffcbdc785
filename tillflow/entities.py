"""Declarations of the retail entities: columns, keys, topics and namings.

Each entity is declared once and shared by the batch jobs, the stream loads
and the silver layer.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topics of the message log, one per streamed entity.
EMPLOYEES_TOPIC = "employees-topic"
PRODUCTS_TOPIC = "products-topic"
SALES_TOPIC = "sales-topic"
TOPICS = (EMPLOYEES_TOPIC, PRODUCTS_TOPIC, SALES_TOPIC)

# Header names of the CSV extracts (also the JSON keys of the messages).
COUNTRY_COLUMNS = ["CountryID", "CountryName", "CountryCode"]
CUSTOMER_COLUMNS = ["CustomerID", "FirstName", "MiddleInitial", "LastName", "CityID", "Address"]
EMPLOYEE_COLUMNS = [
    "EmployeeID", "FirstName", "MiddleInitial", "LastName", "BirthDate", "Gender", "CityID", "HireDate",
]
PRODUCT_COLUMNS = [
    "ProductID", "ProductName", "Price", "CategoryID", "Class", "ModifyDate", "Resistant",
    "IsAllergic", "VitalityDays",
]
SALES_COLUMNS = [
    "SalesID", "SalesPersonID", "CustomerID", "ProductID", "Quantity", "Discount", "TotalPrice",
    "SalesDate", "TransactionNumber",
]

# Positional names used by the batch loads, which read files without a header.
# They differ from the header names on purpose: the batch warehouse tables
# were designed with these names.
EMPLOYEE_BATCH_NAMES = [
    "EmployeeID", "FirstName", "MiddleName", "LastName", "BirthDate", "Gender", "DepartmentID", "HireDate",
]
PRODUCT_BATCH_NAMES = [
    "ProductID", "ProductName", "Price", "CategoryID", "Priority", "CreatedDate", "Durability",
    "isallergic", "Stock",
]
SALES_BATCH_NAMES = [
    "TransactionID", "ProductID", "ZipCode", "CustomerID", "Quantity", "Discount", "Tax",
    "TransactionDate", "TransactionNumber",
]

TOPIC_COLUMNS = {
    EMPLOYEES_TOPIC: EMPLOYEE_COLUMNS,
    PRODUCTS_TOPIC: PRODUCT_COLUMNS,
    SALES_TOPIC: SALES_COLUMNS,
}
TOPIC_KEYS = {EMPLOYEES_TOPIC: "EmployeeID", PRODUCTS_TOPIC: "ProductID", SALES_TOPIC: "SalesID"}
TOPIC_TARGETS = {EMPLOYEES_TOPIC: "employees", PRODUCTS_TOPIC: "products", SALES_TOPIC: "sales"}

# The envelope of a message: the subset of the Kafka source schema we use,
# so a Parquet file stream with these columns can stand in for a broker.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# The recorded responses of the cart REST service.
CART_PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Typed rows written by the three stream loads.
EMPLOYEE_TYPED = T.StructType([
    T.StructField("EmployeeID", T.IntegerType()),
    T.StructField("FirstName", T.StringType()),
    T.StructField("MiddleInitial", T.StringType()),
    T.StructField("LastName", T.StringType()),
    T.StructField("BirthDate", T.DateType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("CityID", T.IntegerType()),
    T.StructField("HireDate", T.DateType()),
])
PRODUCT_TYPED = T.StructType([
    T.StructField("ProductID", T.IntegerType()),
    T.StructField("ProductName", T.StringType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("CategoryID", T.IntegerType()),
    T.StructField("Class", T.StringType()),
    T.StructField("ModifyDate", T.TimestampNTZType()),
    T.StructField("Resistant", T.StringType()),
    T.StructField("IsAllergic", T.StringType()),
    T.StructField("VitalityDays", T.IntegerType()),
])
SALES_TYPED = T.StructType([
    T.StructField("SalesID", T.IntegerType()),
    T.StructField("SalesPersonID", T.IntegerType()),
    T.StructField("CustomerID", T.IntegerType()),
    T.StructField("ProductID", T.IntegerType()),
    T.StructField("Quantity", T.IntegerType()),
    T.StructField("Discount", T.DoubleType()),
    T.StructField("TotalPrice", T.DoubleType()),
    T.StructField("SalesDate", T.DateType()),
    T.StructField("TransactionNumber", T.StringType()),
])
TOPIC_TYPED = {EMPLOYEES_TOPIC: EMPLOYEE_TYPED, PRODUCTS_TOPIC: PRODUCT_TYPED, SALES_TOPIC: SALES_TYPED}

# Layout of the sales landing area: files directly in ``sales/`` ending in
# ``.csv`` (case-sensitive) are exports; ``.CSV`` files and sub-folders are not.
SALES_EXPORT_FILE_RE = r"^sales/[^/]*\.csv$"
PRODUCT_SNAPSHOT_RE = r"^products/([0-9]{4}-[0-9]{2}-[0-9]{2})/"
