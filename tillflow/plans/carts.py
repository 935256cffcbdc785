"""Cart service responses: choose the usable fetch per page, then flatten carts to lines.

Parsing happens on the executors, one response body per row; a page holds a
bounded number of carts, so no row grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.functions import codec
from tillflow.operators.projection import once

CART_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("userId", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("transactionNumber", T.StringType()),
    T.StructField("products", T.ArrayType(T.StructType([
        T.StructField("id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("discountPercentage", T.DoubleType()),
    ]))),
])

_PAGE_SCHEMA = T.StructType([T.StructField("carts", T.ArrayType(T.StringType()))])


def carts_array(body: Column) -> Column:
    """The ``carts`` array of a body as JSON texts, NULL unless the body is one JSON object holding an array."""
    parsed = F.from_json(body, _PAGE_SCHEMA).getField("carts")
    is_array = F.coalesce(F.get_json_object(body, "$.carts").startswith("["), F.lit(False))
    ok = codec.decode_status(body.cast("binary")).isNull() & is_array
    return F.when(ok, parsed)


def usable_fetches(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 whose body is a JSON object with a ``carts`` array."""
    return once(pages, {"_carts": carts_array(F.col("body"))}).filter(
        (F.col("status") == 200) & F.col("_carts").isNotNull()
    )


def used_fetches(pages: DataFrame) -> DataFrame:
    """Per url the latest usable fetch: url, page_id, fetched_at and the carts as JSON texts."""
    usable = usable_fetches(pages)
    latest = F.max_by(F.struct("page_id", "fetched_at", "_carts"), F.struct("fetched_at", "page_id"))
    return usable.groupBy("url").agg(latest.alias("_u")).select(
        "url", F.col("_u.page_id").alias("page_id"), F.col("_u.fetched_at").alias("fetched_at"),
        F.col("_u._carts").alias("carts"),
    )


def all_carts(pages: DataFrame) -> DataFrame:
    """One row per cart of the used fetches, with its text; keeps whether optional keys were sent. ``id`` may be NULL."""
    per_cart = used_fetches(pages).select("url", "page_id", F.explode("carts").alias("text"))
    parsed = once(per_cart, {
        "c": F.from_json("text", CART_SCHEMA),
        "has_transaction_number": F.array_contains(F.json_object_keys("text"), "transactionNumber"),
    })
    return parsed.select(
        "url", "page_id", "text",
        F.col("c.id").alias("id"), F.col("c.userId").alias("userId"), F.col("c.timestamp").alias("timestamp"),
        F.col("c.transactionNumber").alias("transactionNumber"), "has_transaction_number",
        F.col("c.products").alias("products"),
    )


def carts(pages: DataFrame) -> DataFrame:
    """The carts that have an id."""
    return all_carts(pages).filter(F.col("id").isNotNull())


def fetch_report(urls: DataFrame, log: DataFrame) -> DataFrame:
    """Per url the number of requests, the ``page_id`` of the usable reply and how many carts it has; NULL without one."""
    requests = log.groupBy("url").agg(F.count(F.lit(1)).cast("int").alias("requests"))
    used = used_fetches(log).select("url", "page_id", F.size("carts").alias("carts"))
    return urls.select("url").distinct().join(requests, "url", "left").join(used, "url", "left").select(
        "url", F.coalesce("requests", F.lit(0)).alias("requests"), "page_id", "carts")


def transaction_number(value: Column, present: Column, cart_id: Column) -> Column:
    """The cart's value when the key was sent (null stays NULL), else ``TXN`` and the id padded to five digits."""
    return F.when(present, value).otherwise(F.format_string("TXN%05d", cart_id))


def percent_to_fraction(c: Column) -> Column:
    """A percentage as a fraction; absent or null counts as 0."""
    return F.coalesce(c, F.lit(0.0)) / F.lit(100.0)


def silver_cart_lines(pages: DataFrame) -> DataFrame:
    """One row per cart item, keyed by cart id and 1-based item position; missing times stay NULL."""
    items = carts(pages).select("*", F.posexplode("products").alias("pos", "item"))
    return items.select(
        F.col("id").alias("SalesID"),
        (F.col("pos") + 1).cast("int").alias("line"),
        F.col("userId").alias("SalesPersonID"),
        F.col("item.id").alias("ProductID"),
        F.col("item.quantity").alias("Quantity"),
        percent_to_fraction(F.col("item.discountPercentage")).alias("Discount"),
        F.timestamp_millis("timestamp").alias("SalesDate"),
        transaction_number(F.col("transactionNumber"), F.col("has_transaction_number"), F.col("id"))
        .alias("TransactionNumber"),
    )


def _timestamp_literal(value: dt.datetime) -> Column:
    """A UTC wall-clock time as a TIMESTAMP literal (the session zone is UTC)."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def api_cart_products(found: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The cart lines table as the hourly REST job loads it, from ``carts`` or ``all_carts``.

    CustomerID and ProductID both carry the item id, as the warehouse table
    was designed; a cart without a time takes the run's ``as_of`` time.
    """
    items = found.select("*", F.explode("products").alias("item"))
    return items.select(
        F.col("id").alias("SalesID"),
        F.col("userId").alias("SalesPersonID"),
        F.col("item.id").alias("CustomerID"),
        F.col("item.id").alias("ProductID"),
        F.col("item.quantity").alias("Quantity"),
        percent_to_fraction(F.col("item.discountPercentage")).cast("float").alias("Discount"),
        F.coalesce(F.timestamp_millis("timestamp"), _timestamp_literal(as_of)).alias("SalesDate"),
        transaction_number(F.col("transactionNumber"), F.col("has_transaction_number"), F.col("id"))
        .alias("TransactionNumber"),
    )
