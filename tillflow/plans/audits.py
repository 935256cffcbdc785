"""Data-quality audits of the raw feeds and the silver tables.

Each audit is one or two grouped aggregates over the raw rows, so it scales
with the data and combines map-side; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow import entities as E
from tillflow.functions import codec
from tillflow.functions.parse import (
    date_or_null,
    discount_decimal,
    is_int_text,
    is_number_text,
    timestamp_or_null,
    truncated_int_or_null,
)
from tillflow.operators.cleaning import data_lines
from tillflow.operators.projection import once
from tillflow.plans import carts as C
from tillflow.plans import messages as M
from tillflow.plans.enrich import revenue


def _class_column(classes: list[tuple[Column, str]], otherwise: str) -> Column:
    expr = None
    for cond, name in classes:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(otherwise))


# Field rules of the three loads, by topic, as "does the text parse?" tests.
def _is_date(c: Column) -> Column:
    return date_or_null(c).isNotNull()


def _is_timestamp(c: Column) -> Column:
    return timestamp_or_null(c).isNotNull()


def _is_truncated_int(c: Column) -> Column:
    return truncated_int_or_null(c).isNotNull()


AUDITED_FIELDS = {
    E.EMPLOYEES_TOPIC: [("EmployeeID", is_int_text), ("CityID", is_int_text), ("BirthDate", _is_date),
                        ("HireDate", _is_date)],
    E.PRODUCTS_TOPIC: [("ProductID", is_int_text), ("Price", is_number_text), ("CategoryID", is_int_text),
                       ("ModifyDate", _is_timestamp), ("VitalityDays", _is_truncated_int)],
    E.SALES_TOPIC: [("SalesID", is_int_text), ("SalesPersonID", is_int_text), ("CustomerID", is_int_text),
                    ("ProductID", is_int_text), ("Quantity", is_int_text), ("Discount", is_number_text),
                    ("TotalPrice", is_number_text), ("SalesDate", _is_date)],
}
FIELD_CLASSES = ("absent", "empty", "unparsable", "parsed")


def field_parse_audit(log: DataFrame) -> DataFrame:
    """Per topic and typed field: how often it is absent, empty, unparsable or parsed.

    Each field of a message is classed once. One aggregate pass per topic then
    counts every (field, class), and the one-row result is turned into one row per field.
    """
    out = None
    for topic, fields in AUDITED_FIELDS.items():
        names = [f for f, _ in fields]
        text = M.topic_messages(log, topic).select(codec.value_text(F.col("value")).alias("_txt"), "value")
        decoded = once(text, {
            "_status": codec.decode_status_of_text(F.col("_txt"), F.col("value")),
            "f": codec.decode_text_fields(F.col("_txt"), names),
            "k": F.json_object_keys("_txt"),
        }).filter(F.col("_status").isNull())
        classes = {}
        for name, parses in fields:
            v = F.col("f").getField(name)
            classes[name] = _class_column([
                (~F.array_contains("k", name), "absent"),
                (v.isNull() | (v == F.lit("")), "empty"),
                (~F.coalesce(parses(v), F.lit(False)), "unparsable"),
            ], "parsed")
        one_row = once(decoded.select("f", "k"), classes).agg(
            *(F.count_if(F.col(name) == F.lit(c)).alias(f"{name}__{c}") for name in names for c in FIELD_CLASSES))
        rows = F.inline(F.array(*[
            F.struct(F.lit(name).alias("field"), *[F.col(f"{name}__{c}").alias(c) for c in FIELD_CLASSES])
            for name in names
        ]))
        part = one_row.select(rows).select(F.lit(topic).alias("topic"), "field", *FIELD_CLASSES)
        out = part if out is None else out.unionByName(part)
    return out


def orphan_reference_report(sales: DataFrame, products: DataFrame, customers: DataFrame, employees: DataFrame,
                            cities: DataFrame, categories: DataFrame) -> DataFrame:
    """References that point to no known row, by the silver tables; all five references listed."""
    def orphans(name: str, refs: DataFrame, ref_col: str, keys: DataFrame, key_col: str) -> DataFrame:
        ids = refs.select(F.col(ref_col).cast("bigint").alias("id")).filter(F.col("id").isNotNull())
        known = keys.select(F.col(key_col).cast("bigint").alias("id"))
        missing = ids.join(known, "id", "left_anti")
        return missing.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")).select(
            F.lit(name).alias("reference"), "rows", "distinct_ids")

    parts = [
        orphans("product", sales, "ProductID", products, "ProductID"),
        orphans("customer", sales, "CustomerID", customers, "CustomerID"),
        orphans("salesperson", sales, "SalesPersonID", employees, "EmployeeID"),
        orphans("city", customers, "CityID", cities, "CityID"),
        orphans("category", products, "CategoryID", categories, "CategoryID"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_conflicts(log: DataFrame) -> DataFrame:
    """Keys sent in several valid messages with different typed content, and the message that won."""
    out = None
    for topic in E.TOPICS:
        key = E.TOPIC_KEYS[topic]
        names = [f.name for f in E.TOPIC_TYPED[topic].fields]
        valid = M.type_messages(M.topic_messages(log, topic), topic).filter(F.col("reject_reason").isNull())
        per_key = valid.groupBy(key).agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(F.struct(*names)).alias("versions"),
            F.min_by(F.struct("partition", "offset"), F.struct(*M.ARRIVAL_ORDER)).alias("w"),
        )
        part = per_key.filter(F.col("versions") >= 2).select(
            F.lit(topic).alias("topic"), F.col(key).alias("id"), "messages", "versions",
            F.col("w.partition").alias("winner_partition"), F.col("w.offset").alias("winner_offset"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def cart_page_audit(pages: DataFrame) -> DataFrame:
    """Per page url: fetches, failures, unusable bodies, and the fetch the cart load uses."""
    flagged = once(pages, {"_carts": C.carts_array(F.col("body"))}).withColumn(
        "_usable", (F.col("status") == 200) & F.col("_carts").isNotNull())
    used = F.max_by(F.struct("page_id", F.size("_carts").alias("n")),
                    F.when(F.col("_usable"), F.struct("fetched_at", "page_id")))
    return flagged.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.count_if((F.col("status") == 200) & ~F.col("_usable")).alias("unusable"),
        used.alias("u"),
    ).select("url", "fetches", "failed", "unusable", F.col("u.page_id").alias("used_page_id"),
             F.col("u.n").cast("int").alias("carts"))


def zip_code_audit(city_rows: DataFrame) -> DataFrame:
    """Classify zip codes by what an integer cast would do to them."""
    z = F.col("Zipcode")
    cls = _class_column([
        (z.isNull(), "null"),
        (F.trim(z) == F.lit(""), "blank"),
        (z != F.trim(z), "padded"),
        (z.rlike("^0[0-9]{4}$"), "leading_zero"),
        (z.rlike("^[0-9]{5}$"), "zip5"),
        (z.rlike("^[0-9]{5}-[0-9]{4}$"), "zip4"),
    ], "other")
    return city_rows.groupBy(cls.alias("zip_class")).agg(F.count(F.lit(1)).alias("cities"))


def customer_address_quality(customer_lines: DataFrame) -> DataFrame:
    """Classify the address of every data line of the customer extract."""
    a = F.col("Address")
    cls = _class_column([
        (a.isNull(), "null"),
        (a == F.lit(""), "empty"),
        (a.rlike(r"(?U)^\s+$"), "blank"),
        (a.rlike("[\\n\\r]"), "multiline"),
        (F.length(a) > 200, "long"),
    ], "ok")
    return data_lines(customer_lines).groupBy(cls.alias("addr_class")).agg(F.count(F.lit(1)).alias("lines"))


def message_arrival_heatmap(log: DataFrame) -> DataFrame:
    """Messages by topic, UTC weekday (1 = Monday) and UTC hour of arrival."""
    return log.groupBy(
        "topic",
        (F.weekday("timestamp") + 1).alias("weekday"),
        F.hour("timestamp").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("messages"))


def replayed_message_report(log: DataFrame) -> DataFrame:
    """Groups of messages with byte-identical values on a topic, sent more than once."""
    groups = log.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("partition", "offset", "timestamp"), F.struct(*M.ARRIVAL_ORDER)).alias("first"),
        F.max("timestamp").alias("last_ts"),
    )
    return groups.filter(F.col("copies") >= 2).select(
        "topic", F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"),
        F.col("first.timestamp").alias("first_ts"), "last_ts", "copies",
    )


def late_sales_arrivals(log: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Sale messages that arrived more than ``max_lag_days`` after the sale date they carry."""
    text = M.topic_messages(log, E.SALES_TOPIC).select(
        "partition", "offset", "timestamp", "value", codec.value_text(F.col("value")).alias("_txt"))
    msgs = once(text, {
        "_status": codec.decode_status_of_text(F.col("_txt"), F.col("value")),
        "f": codec.decode_text_fields(F.col("_txt"), ["SalesID", "SalesDate"]),
    }).filter(F.col("_status").isNull())
    dated = msgs.select(
        "partition", "offset", F.col("f.SalesID").alias("sales_id"),
        date_or_null(F.col("f.SalesDate")).alias("sales_date"), F.col("timestamp").alias("arrived"),
    ).filter(F.col("sales_date").isNotNull())
    lagged = dated.withColumn("lag_days", F.datediff(F.to_date("arrived"), F.col("sales_date")).cast("int"))
    return lagged.filter(F.col("lag_days") > max_lag_days)


def topic_record_counts(log: DataFrame) -> DataFrame:
    """Messages per topic, every message counted."""
    return log.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))


def malformed_messages(log: DataFrame) -> DataFrame:
    """Messages whose bytes are not UTF-8 or not exactly one JSON object, with the raw bytes."""
    flagged = once(log.select("topic", "partition", "offset", "value"),
                   {"reason": codec.decode_status(F.col("value"))})
    return flagged.select("topic", "partition", "offset", "reason", F.col("value").alias("raw")).filter(
        F.col("reason").isNotNull())


def customer_record_conflicts(customer_lines: DataFrame) -> DataFrame:
    """Customer ids given with two or more distinct rows in the extract."""
    lines = data_lines(customer_lines).withColumn("_id", F.trim("CustomerID")).filter(F.col("_id").isNotNull())
    grouped = lines.groupBy("_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct(*E.CUSTOMER_COLUMNS)).alias("versions"),
        F.max(F.struct("file_name", "line_no")).alias("last"),
    )
    return grouped.filter(F.col("versions") >= 2).select(
        F.col("_id").alias("CustomerID"), "lines", "versions",
        F.col("last.file_name").alias("last_file"), F.col("last.line_no").alias("last_line_no"),
    )


def total_price_mismatch(sales: DataFrame, products: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Sales whose stated TotalPrice differs from quantity x list price x (1 - discount) by more than a cent."""
    joined = sales.join(products.select("ProductID", "Price"), "ProductID").filter(
        F.col("TotalPrice").isNotNull() & F.col("Quantity").isNotNull() & F.col("Price").isNotNull())
    expected = revenue(F.col("Quantity"), F.col("Price"), discount_decimal(F.col("Discount")))
    stated = F.col("TotalPrice").try_cast("decimal(18,2)")
    rows = joined.select(
        "SalesID", "ProductID", stated.alias("stated"), expected.alias("expected"),
    ).withColumn("difference", (F.col("stated") - F.col("expected")).cast("decimal(38,6)"))
    return rows.filter(F.abs("difference") > F.lit(tolerance).cast("decimal(4,2)"))


def product_price_outliers(products: DataFrame) -> DataFrame:
    """Products priced outside [q1 - 1.5 iqr, q3 + 1.5 iqr] of their category (exact, interpolated quartiles)."""
    priced = products.filter(F.col("Price").isNotNull() & F.col("CategoryID").isNotNull())
    price = F.col("Price").cast("double")
    quartiles = priced.groupBy("CategoryID").agg(
        F.percentile(price, 0.25).alias("q1"), F.percentile(price, 0.75).alias("q3"))
    joined = priced.join(quartiles, "CategoryID")
    iqr = F.col("q3") - F.col("q1")
    direction = (
        F.when(price < F.col("q1") - 1.5 * iqr, F.lit("low")).when(price > F.col("q3") + 1.5 * iqr, F.lit("high"))
    )
    return joined.select("ProductID", "CategoryID", "Price", "q1", "q3", direction.alias("direction")).filter(
        F.col("direction").isNotNull())
