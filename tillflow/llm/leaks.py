"""Find benchmark passages in training documents by winnowing.

Texts are reduced to words: runs of letters, digits and characters beyond ASCII,
with A-Z in lower case. Every run of ``GRAM`` words has a hash, and of each
``WINDOW - GRAM + 1`` neighbouring hashes the smallest is kept as a fingerprint.
Both sides pick theirs in the same way, so any passage of ``WINDOW`` words that
they share has a fingerprint in common. Documents with a common fingerprint are
then compared window by window, which extends the hits to all the words that lie
in a shared passage. An item of fewer words than a window is one window itself, and
documents are fingerprinted at every run of that length too.

Everything is made of built-in functions: no Python runs on the executors.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.operators.projection import once
from tillflow.session import run_folder

#: Words of a passage that counts, and of the runs that are fingerprinted within it.
WINDOW, GRAM = 10, 5

_SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in order; empty for NULL."""
    spaced = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + _SEPARATORS,
                         string.ascii_lowercase + " " * len(_SEPARATORS))
    return F.transform(F.array_remove(F.split(spaced, " "), ""), lambda w: F.xxhash64(w))


def _runs(words: str, length: int) -> Column:
    """A hash for every run of ``length`` consecutive words; none in a shorter text."""
    starts = F.sequence(F.lit(1), F.size(words) - (length - 1))
    return F.when(F.size(words) >= length, F.transform(
        starts, lambda i: F.xxhash64(F.lit(length), F.slice(words, i, length)))).otherwise(
        F.array().cast("array<bigint>"))


def fingerprints(texts: DataFrame, words: str, short: list[int]) -> DataFrame:
    """Add ``prints``: the winnowed hashes of each text, and all runs of the ``short`` lengths."""
    span = WINDOW - GRAM + 1
    grams = once(texts, {"grams": _runs(words, GRAM)})
    starts = F.sequence(F.lit(1), F.size("grams") - (span - 1))
    least = F.when(F.size("grams") >= span, F.array_distinct(F.transform(
        starts, lambda i: F.array_min(F.slice("grams", i, span))))).otherwise(F.array().cast("array<bigint>"))
    # Runs of a short length are told from longer ones by their hash, which holds the length.
    prints = F.concat(least, *(F.array_distinct(F.transform(_runs(words, n), lambda h: F.xxhash64(h))) for n in short))
    return grams.withColumn("prints", prints).drop("grams")


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the (start, length) spans."""
    first = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(done: Column, span: Column) -> Column:
        end = F.greatest(done["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (done["n"] + end - F.greatest(done["end"], span["start"])).alias("n"))

    return F.aggregate(F.array_sort(spans), first, add, lambda done: done["n"])


def _copies(text: str) -> list[Column]:
    """Two checksums of a text; copies of a text are compared with the benchmark once."""
    return [F.xxhash64(F.col(text)).alias("text_a"), F.hash(F.col(text)).alias("text_b")]


def _compare(docs: DataFrame, items: DataFrame, text: str, item_id: str, item_text: str) -> tuple[DataFrame, DataFrame]:
    """Stored tables: the rows of ``docs`` without their texts, with ``n_words``; and the hits of each leaking text."""
    spark = docs.sparkSession
    items = once(items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("item")),
                 {"words": word_hashes(F.col("item"))}).filter(F.size("words") > 0).select("item_id", "words")
    stored = run_folder(spark, "leaks")
    items.write.parquet(f"{stored}/items")
    items = spark.read.parquet(f"{stored}/items")
    sizes = items.select(F.size("words").alias("n")).filter(F.col("n") < WINDOW).distinct()
    short = sorted(r["n"] for r in sizes.collect())  # at most nine lengths

    tokenised = once(docs.select(F.struct(*(c for c in docs.columns if c != text)).alias("carried"), *_copies(text),
                                 F.col(text).alias("text")), {"words": word_hashes(F.col("text"))}).drop("text")
    fingerprints(tokenised, "words", short).withColumn("n_words", F.size("words").cast("long")).drop(
        "words").write.parquet(f"{stored}/prints")
    printed = spark.read.parquet(f"{stored}/prints")
    marks = fingerprints(items, "words", short).select(F.explode("prints").alias("print")).distinct()
    suspects = printed.select("text_a", "text_b", F.explode("prints").alias("print")).join(
        marks, "print", "left_semi").select("text_a", "text_b").distinct()

    def windows(rows: DataFrame, words: str, *keys: str) -> DataFrame:
        def located(n: int) -> Column:
            return F.transform(_runs(words, n), lambda h, i: F.struct(
                i.alias("start"), F.lit(n).alias("length"), h.alias("window")))

        return rows.select(*keys, F.inline(F.concat(*map(located, [WINDOW, *short]))))

    whole = windows(items, "words", "item_id").join(
        items.select("item_id", F.least(F.size("words"), F.lit(WINDOW)).alias("length")), ["item_id", "length"]
    ).select("item_id", "window", "length").distinct()
    texts = docs.select(*_copies(text), F.col(text).alias("text")).join(
        suspects, ["text_a", "text_b"], "left_semi").groupBy("text_a", "text_b").agg(F.first("text").alias("text"))
    compared = windows(once(texts, {"words": word_hashes(F.col("text"))}).drop("text"), "words", "text_a", "text_b")
    compared.join(whole, ["window", "length"]).groupBy("text_a", "text_b").agg(
        _covered(F.collect_set(F.struct("start", "length"))).alias("n_hit"),
        F.array_sort(F.collect_set("item_id")).alias("item_ids")).write.parquet(f"{stored}/hits")
    return printed.drop("prints"), spark.read.parquet(f"{stored}/hits")


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Compare every whole document with every whole benchmark item.

    Returns the columns of ``docs`` without ``text``, and ``n_words``, ``n_hit``
    (words inside a shared passage), ``item_ids`` (of the items sharing one, as sorted
    strings) and ``contaminated``. A NULL or wordless text shares nothing. Rows are kept one
    for one; columns of these names are replaced.
    """
    added = ["n_words", "n_hit", "item_ids", "contaminated"]
    docs = docs.drop(*(c for c in added if c != text))
    rows, hits = _compare(docs, items, text, item_id, item_text)
    return rows.join(hits, ["text_a", "text_b"], "left").select(
        "carried.*", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), F.col("n_hit").isNotNull().alias("contaminated"))


def without_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that share no passage with the benchmark, unchanged."""
    _, hits = _compare(docs.select(text, F.lit(0).alias("none")), items, text, item_id, item_text)
    return docs.select(F.struct(*docs.columns).alias("carried"), *_copies(text)).join(
        hits, ["text_a", "text_b"], "left_anti").select("carried.*")
