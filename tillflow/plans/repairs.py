"""Mend rejected messages whose only fault is a known way of writing numbers, and load them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.parse import NUMBER_TEXT_RE
from tillflow.functions.text import strip_white
from tillflow.operators.cleaning import first_per_key
from tillflow.plans import messages as M
from tillflow.plans.sales_loads import batch_writer_id
from tillflow.session import run_folder
from tillflow.sinks import keyed

GROUPED_RE = r"^([+-]?[0-9]{1,3}(?:,[0-9]{3})+)([.][0-9]*)?(%?)$"
#: Fields in which a percentage stands for a fraction.
FRACTIONS = ("Discount",)


def mended(field: str, text: Column, whole: bool) -> Column:
    """The text of an id or number field with known faults put right; ``whole`` fields take integers only.

    ``n/a`` becomes NULL, separators of thousands go, a percentage in a fraction field is divided by 100, and an
    integer field loses a point followed by zeros. Any other text stays as it is.
    """
    bare = strip_white(text)
    plain = F.when(bare.rlike(GROUPED_RE), F.replace(bare, F.lit(","), F.lit(""))).otherwise(bare)
    if field in FRACTIONS:
        number = F.regexp_extract(plain, "^(.*)%$", 1)
        plain = F.when(plain.endswith("%") & number.rlike(NUMBER_TEXT_RE), (number.try_cast("double") / 100).cast("string")).otherwise(plain)
    if whole:
        plain = F.regexp_replace(plain, r"^([+-]?[0-9]+)[.]0+$", "$1")
    return F.when(bare != "n/a", F.when(plain == bare, text).otherwise(plain))


def repair_rejects(spark: SparkSession, loads: dict) -> DataFrame:
    """Mend the rejects of every load, and insert those that are valid now and whose key the target lacks.

    Of several messages with one key the earliest is inserted; stored rows never change. Returns one row per rejected
    message: ``topic``, ``partition``, ``offset``, ``outcome`` (``inserted``, ``key_held`` or ``unrepaired``) and ``id``.
    Unrepaired messages stay in the rejects table.
    """
    out, folder = None, run_folder(spark, "repairs")
    for topic, load in loads.items():
        rejects = load.rejects(spark).withColumnRenamed("raw", "value")
        M.type_messages(rejects, topic, mend=mended).write.parquet(f"{folder}/{topic}/typed")
        typed = spark.read.parquet(f"{folder}/{topic}/typed")
        valid = typed.filter(F.col("reject_reason").isNull())
        first = first_per_key(valid.select(*load.schema.names, *M.ARRIVAL_ORDER), [load.key], list(M.ARRIVAL_ORDER))
        first.join(load.table.stored_arrivals(first).select(load.key), load.key, "left_anti").write.parquet(f"{folder}/{topic}/inserted")
        fresh = spark.read.parquet(f"{folder}/{topic}/inserted")
        load.table.insert(fresh.select(*load.schema.names, keyed.arrival_now().alias("arrived")), batch_writer_id())
        outcome = F.when(F.col("reject_reason").isNotNull(), "unrepaired").when(F.col("fresh"), "inserted").otherwise("key_held")
        told = typed.join(fresh.select("partition", "offset", F.lit(True).alias("fresh")), ["partition", "offset"], "left").select(
            "topic", "partition", "offset", outcome.alias("outcome"), F.when(F.col("reject_reason").isNull(), F.col(load.key)).alias("id"))
        out = told if out is None else out.unionByName(told)
    return out
