"""Streaming reports over the message log: hourly revenue, enriched sales, replay-free sales, progress.

Revenue windows are kept as per-batch partial totals: each micro-batch adds
the totals of the sales it newly accepted and takes off those of the sales that
an earlier message of its own replaces, written to its own folder (so a
replayed batch replaces, never adds), and the window table sums the partials.
Late messages therefore update their window whenever they arrive; nothing is
dropped by a watermark, and the state is one small row per hour per batch.

Of a folder, each micro-batch reads ``files`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow import entities as E
from tillflow.plans import messages as M
from tillflow.plans.enrich import customer_dimension, product_dimension, revenue
from tillflow.plans.layers import write_table
from tillflow.plans.raw import deal
from tillflow.functions.parse import discount_decimal
from tillflow.sinks import keyed
from tillflow.streaming.topic_loads import read_message_stream, split_typed

_COUNTED = T.StructType([E.SALES_TYPED[n] for n in ("SalesID", "Quantity", "TotalPrice")])


def _winning_sales(batch: DataFrame) -> DataFrame:
    """The earliest valid sale message per SalesID of a batch, with its arrival."""
    typed = M.type_messages(M.topic_messages(deal(batch), E.SALES_TOPIC), E.SALES_TOPIC)
    return split_typed(typed, E.SALES_TOPIC)[0]


def revenue_windows(spark: SparkSession, source: str | dict, folder: str, window: str = "1 hour", files: int = 1) -> DataFrame:
    """Hourly totals by arrival time of the accepted sales, updated as messages arrive."""
    accepted, partials = keyed.KeyedTable(f"{folder}/accepted_sales", _COUNTED, "SalesID"), f"{folder}/window_partials"
    accepted.create(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        accepted.insert(_winning_sales(batch), batch_id)
        added = accepted.written(spark, batch_id)
        replaced = accepted.read(spark, through=batch_id - 1, arrived=True).join(
            added.filter("corrects").select("SalesID"), "SalesID", "left_semi")
        sales = added.drop("corrects").withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
        totals = sales.groupBy(F.window("arrived.timestamp", window).alias("w")).agg(
            F.sum("sign").alias("sales"), F.sum(F.col("sign") * F.col("Quantity")).cast("bigint").alias("units"),
            F.sum(F.col("sign") * F.col("TotalPrice")).alias("total_price"),
        ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                 "sales", "units", "total_price")
        keyed.write_batch_rows(totals, partials, batch_id)

    stream = read_message_stream(spark, source, E.SALES_TOPIC, max_files_per_trigger=files)
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return window_totals(spark, partials)


def window_totals(spark: SparkSession, partials: str) -> DataFrame:
    """Sum the per-batch partial totals into one row per window."""
    return spark.read.parquet(partials).groupBy("window_start", "window_end").agg(
        F.sum("sales").cast("bigint").alias("sales"), F.sum("units").cast("bigint").alias("units"),
        F.sum("total_price").alias("total_price"),
    ).filter("sales > 0")


def enrich_sales_stream(spark: SparkSession, source: str | dict, layers, folder: str, files: int = 1) -> DataFrame:
    """Each sale enriched from static silver tables, one row per SalesID, the earliest message winning.

    The static dimensions are written once before the stream starts, so each
    batch joins against stored tables instead of rebuilding them.
    """
    products = write_table(product_dimension(layers.products, layers.categories), f"{folder}/dim_products")
    customers = write_table(customer_dimension(layers.customers, layers.cities, layers.countries),
                            f"{folder}/dim_customers")

    def enriched(sales: DataFrame) -> DataFrame:
        joined = sales.join(products, "ProductID", "left").join(customers, "CustomerID", "left")
        discount = discount_decimal(F.col("Discount"))
        return joined.select(
            "SalesID", "SalesDate", "ProductID", "ProductName", "CategoryID", "CategoryName", "CustomerID",
            "CustomerName", F.col("CountryID").cast("bigint").alias("CountryID"),
            revenue(F.col("Quantity"), F.col("Price"), discount).alias("Revenue"), "arrived",
        )

    none = spark.createDataFrame([], T.StructType([*E.SALES_TYPED.fields, T.StructField("arrived", keyed.ARRIVAL)]))
    table = keyed.KeyedTable(f"{folder}/enriched", enriched(none).drop("arrived").schema, "SalesID")
    table.create(spark)

    def process(batch: DataFrame, batch_id: int) -> None:
        table.insert(enriched(_winning_sales(batch)), batch_id)

    stream = read_message_stream(spark, source, E.SALES_TOPIC, max_files_per_trigger=files)
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return table.read(spark)


def dedup_sales_stream(spark: SparkSession, source: str | dict, folder: str, horizon: str = "7 days", files: int = 1) -> DataFrame:
    """Sale messages with byte-identical repeats dropped, remembering values only within ``horizon``.

    Uses a watermark on the append time: state holds one fingerprint per value
    seen within the horizon and is purged as the watermark passes.
    """
    stream = read_message_stream(spark, source, E.SALES_TOPIC, max_files_per_trigger=files)
    fingerprinted = stream.withColumn("fingerprint", F.sha2(F.col("value"), 256))
    unique = fingerprinted.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(["topic", "fingerprint"])
    out = f"{folder}/deduplicated"
    query = (unique.select("topic", "partition", "offset", "timestamp", "value", "fingerprint")
             .writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


def topic_progress(spark: SparkSession, source: str | dict, folder: str, files: int = 1) -> DataFrame:
    """Per topic partition: messages read, offset range and time range, kept in a checkpointed aggregate."""
    stream = read_message_stream(spark, source, max_files_per_trigger=files)
    progress = stream.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
    )
    out = f"{folder}/progress"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over every (topic, partition) row: one small table.
        batch.write.mode("overwrite").parquet(out)

    query = (progress.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)
