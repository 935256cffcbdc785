"""Checks of a loaded table against the keys it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import entities as E
from tillflow.plans import messages as M


def validate_load(target: str, expected_keys: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """One row of counts: expected keys, loaded rows, NULL keys, duplicate keys, missing and extra keys."""
    expected = expected_keys.select(F.col(key).alias("k"), F.lit(0).alias("row")).filter(F.col("k").isNotNull())
    rows = loaded.select(F.col(key).alias("k"), F.lit(1).alias("row"))
    # Both sides are read once and meet in one shuffle.
    per_key = expected.unionByName(rows).groupBy("k").agg(F.sum("row").alias("n"), (F.min("row") == 0).alias("expected"))
    known = F.col("k").isNotNull()
    return per_key.agg(
        F.count_if("expected").alias("expected_keys"), F.coalesce(F.sum("n"), F.lit(0)).alias("loaded_rows"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(known & (F.col("n") > 1)).alias("duplicate_keys"),
        F.count_if(F.col("expected") & (F.col("n") == 0)).alias("missing_keys"),
        F.count_if(known & ~F.col("expected")).alias("extra_keys"),
    ).select(F.lit(target).alias("target"), "*")


def expected_topic_keys(log: DataFrame, topic: str) -> DataFrame:
    """Keys of the valid messages of one topic, one for each message."""
    typed = M.type_messages(M.topic_messages(log, topic), topic)
    key = E.TOPIC_KEYS[topic]
    return typed.filter(F.col("reject_reason").isNull()).select(key)


def validate_stream_loads(spark: SparkSession, log: DataFrame, loads: dict) -> DataFrame:
    """Counts for each of the three stream targets against the valid messages of its topic."""
    out = None
    for topic, load in loads.items():
        row = validate_load(E.TOPIC_TARGETS[topic], expected_topic_keys(log, topic), load.target(spark),
                            E.TOPIC_KEYS[topic])
        out = row if out is None else out.unionByName(row)
    return out
