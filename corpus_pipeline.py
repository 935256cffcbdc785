"""Turn crawled documents into token ids for training, stage by stage.

Each stage takes the documents that the one before has kept, and its result is
stored before the next begins, so a run can be inspected or taken up again at
any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import leaks, near_dups, pieces, quality, secrets
from tillflow.llm.queries import piece_model, table
from tillflow.session import run_folder


def _set_apart(docs: DataFrame, *needed: str) -> DataFrame:
    """``docs`` with every column that a stage doesn't need numbered, so that no name clashes with the stage's."""
    return docs.toDF(*(c if c in needed else f"own_{k}" for k, c in enumerate(docs.columns)))


def _put_back(rows: DataFrame, docs: DataFrame, *needed: str) -> DataFrame:
    """The columns of ``docs`` again, in their order."""
    return rows.select(*(F.col(c if c in needed else f"own_{k}").alias(c) for k, c in enumerate(docs.columns)))


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or read like no language; those without a text go too."""
    needed = ("text", "lang")
    return _put_back(quality.judge(_set_apart(docs, *needed), keep_text=True).filter("kept"), docs, *needed)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates: the one with the smallest id. Repeated rows go too.

    A document without an id can't be told from its copies by it, and stays. One without a text is no copy of another.
    """
    needed = ("doc_id", "text")
    kept = near_dups.group(docs).filter("kept").select("doc_id").distinct()
    apart = _set_apart(docs, *needed)
    named = apart.filter(F.col("doc_id").isNotNull()).join(kept, "doc_id", "left_semi")
    single = named.withColumn("mark", F.xxhash64("text")).dropDuplicates(["doc_id", "mark"])
    return _put_back(single.drop("mark").unionByName(apart.filter(F.col("doc_id").isNull())), docs, *needed)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. A NULL or empty text holds none."""
    return leaks.without_leaks(docs, table(spark, tables_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and other secrets within the texts. A NULL text stays NULL."""
    found = secrets.scan(_set_apart(docs, "text"))
    redacted = _put_back(found.withColumn("text", secrets.redact(F.col("text"), F.col("spans"))), docs, "text")
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back. A NULL text counts as empty."""
    texts = docs.select("doc_id", "lang", "source", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("before"))
    coded = pieces.round_trip(texts, piece_model(), keep_texts=True)
    return coded.select("doc_id", "lang", "source", "ids", F.size("ids").alias("n_tokens"),
                        (F.xxhash64("decoded") == F.col("before")).alias("reversible"))


STAGES = [
    ("quality rules", keep_prose),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs, stored = table(spark, tables_dir, "documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{stored}/{k}")
        docs = spark.read.parquet(f"{stored}/{k}")
    return docs
