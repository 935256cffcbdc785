"""The corpus jobs: each takes the session and the folder of ``<name>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import fill_middle, language_model, leaks, near_dups, pages, pieces, repeats, secrets, shards, toxicity


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def piece_model() -> str:
    """The merge-type vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text, per document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pieces.round_trip(docs, piece_model())


def _remainder(divisor: int) -> Column:
    """The fold of a document: its id's checksum modulo ``divisor``."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents of two of three folds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = F.coalesce(_remainder(3) == 1, F.lit(False))
    lexicon = toxicity.learn(docs.join(toxicity.fit_rows(labels.filter(~held_out)), "doc_id"))
    return toxicity.score(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted", "n_matches")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return pages.extract(table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard once there is one more."""
    tree = shards.even_tree(3, 2, 4)
    placed = shards.place(table(spark, tables_dir, "documents"), tree, shards.with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = leaks.find_leaks(docs, table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document."""
    found = secrets.scan(table(spark, tables_dir, "documents").select("doc_id", "text"))

    def counted(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{secrets.KINDS[kind]}")

    return found.select("doc_id", *map(counted, range(3)), F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
                        secrets.listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles."""
    return near_dups.group(table(spark, tables_dir, "documents").select("doc_id", "text"), width=3, percent=85)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a word model trained on four of five folds."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder(5) == 1, F.lit(False))
    scored = language_model.score(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, its cuts and digests of both texts."""
    made = fill_middle.arrange(table(spark, tables_dir, "documents").select("doc_id", "text"))
    restored = fill_middle.restore(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored, 256).alias("restored_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of 20 words which an earlier one holds, and a digest of the rest."""
    kept = repeats.remove(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
