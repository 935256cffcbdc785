"""Publishing extract lines as JSON messages to their topics.

Each CSV line becomes one message without a key whose value is a JSON object
of the line's header names and texts. The sink is Kafka, or where no broker is
available a Parquet folder with the envelope columns of the message log.
Records per topic are counted during the write with ``observe``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow import entities as E
from tillflow.functions.codec import encode_json
from tillflow.plans.batch_loads import latest_product_snapshot
from tillflow.sources import csv_files as CSV
from tillflow.sources.csv_records import read_csv


def as_messages(lines: DataFrame, topic: str, columns: list[str]) -> DataFrame:
    """One message per line: topic, no key, the JSON value."""
    return lines.select(
        F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"), encode_json(*columns).alias("value"),
    )


def topic_publish(messages: DataFrame, sink: str | dict) -> dict[str, int]:
    """Write messages (topic, key, value) to Kafka or a Parquet folder; returns records per topic."""
    counted = Observation("published")
    observed = messages.observe(
        counted, *[F.count_if(F.col("topic") == F.lit(t)).alias(t) for t in E.TOPICS]
    )
    if isinstance(sink, dict):
        writer = observed.select("topic", "key", "value").write.format("kafka")
        for k, v in sink.items():
            writer = writer.option(k, v)
        writer.save()
    else:
        observed.withColumn("timestamp", F.current_timestamp()).write.mode("append").parquet(sink)
    return {t: n for t, n in counted.get.items() if n}


def publish_csv_extracts(spark: SparkSession, landing_root: str, sink: str | dict) -> DataFrame:
    """Publish the staff files, the latest product snapshot and the sales export files.

    A missing folder is skipped. Each file is read by its own header; a damaged line fails the job. Returns what was published (read back from a
    Parquet sink; from Kafka, the messages as sent).
    """
    sources = [
        (E.EMPLOYEES_TOPIC, f"{landing_root}/employees", E.EMPLOYEE_COLUMNS),
        (E.PRODUCTS_TOPIC, None, E.PRODUCT_COLUMNS),
        (E.SALES_TOPIC, f"{landing_root}/sales", E.SALES_COLUMNS),
    ]
    frames = []
    for topic, folder, columns in sources:
        if topic == E.PRODUCTS_TOPIC:
            snapshot = latest_product_snapshot(spark, landing_root)
            folder = f"{landing_root}/products/{snapshot or ''}"
        lines = CSV.or_nothing(lambda: read_csv(spark, f"{folder}/*.csv", columns), spark, columns)
        frames.append(as_messages(lines, topic, columns))
    messages = frames[0].unionByName(frames[1]).unionByName(frames[2])
    topic_publish(messages, sink)
    if isinstance(sink, dict):
        return messages
    return spark.read.parquet(sink)
