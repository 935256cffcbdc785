"""Bronze layer: every raw input landed unchanged, with its origin, as Parquet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.plans.raw import RAW_TABLES, RawTables


def origin_of(name: str, df: DataFrame) -> Column:
    """Where each raw row came from: file and line, topic position, page, or source table."""
    if "file_name" in df.columns:
        return F.struct(F.lit("file").alias("kind"), F.col("file_name").alias("file"),
                        F.col("line_no").alias("line"))
    if name == "topic_log":
        return F.struct(F.lit("topic").alias("kind"), F.col("topic"), F.col("partition"), F.col("offset"))
    if name == "cart_pages":
        return F.struct(F.lit("page").alias("kind"), F.col("page_id"), F.col("url"), F.col("fetched_at"))
    return F.struct(F.lit("table").alias("kind"), F.lit(name).alias("table"))


def bronze_layer(spark: SparkSession, raw_root: str, lake_root: str) -> DataFrame:
    """Write each raw input to ``lake_root/bronze/<name>`` and return one row of counts per table."""
    raw = RawTables(spark, raw_root)
    summaries = []
    for name in RAW_TABLES:
        df = raw.table(name)
        landed = df.select("*", origin_of(name, df).alias("_origin"),
                           F.current_timestamp().alias("_landed_at"))
        path = f"{lake_root}/bronze/{name}"
        landed.write.mode("overwrite").parquet(path)
        summaries.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
