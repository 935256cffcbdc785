"""Access to the landed raw inputs (the bronze tables) in a folder.

Each raw input is stored as ``<root>/<name>.parquet`` with its origin kept:
CSV extracts as one row per line with ``file_name`` and ``line_no``, the
message log with topic, partition and offset, cart fetches with their page id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Inputs whose rows carry per-row parsing work (JSON, regular expressions).
ROW_HEAVY = ("topic_log", "sales_csv", "customers_csv", "products_csv", "employees_csv", "cart_pages")

RAW_TABLES = (
    "countries_csv", "customers_csv", "employees_csv", "products_csv", "sales_csv",
    "city_rows", "category_rows", "topic_log", "cart_pages",
)


class RawTables:
    """Lazy readers for the raw inputs below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        # Times are stored and reported in UTC (hours of arrival, calendar
        # dates of epoch times), whatever the cluster's default zone.
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        df = self.spark.read.parquet(self.path(name))
        return spread(df) if name in ROW_HEAVY else df

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return self.table(name)
        raise AttributeError(name)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it has fewer partitions than cores.

    A large input read from many files already has more partitions than cores
    and is returned as it is (no shuffle). A small input stored in a few large
    row groups would otherwise parse its rows on only a few cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def deal(batch: DataFrame) -> DataFrame:
    """Deal the rows of a micro-batch evenly to all cores.

    The number of its partitions doesn't tell how its rows lie: of the parts that a small file is split into, only
    one holds rows, and a partition of a topic may hold most of what has arrived.
    """
    return batch.repartition(max(batch.sparkSession.sparkContext.defaultParallelism, batch.rdd.getNumPartitions()))
