"""Find spelling variants: words that one inserted, deleted or replaced letter turns into a much more frequent word.

Two words differ by one letter exactly if their common prefix and common suffix together reach the longer
one's length less one. Then one of both parts covers half of the longer word, so only words that share such a
half meet. Words that meet are laid out as matrices of code points, once aligned left and once right, and compared
block by block: column after column gives the common prefixes and suffixes of all pairs of two blocks at once.

A task returns one row for each word, with the number of its near words and the best of them, never the pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import run_folder

#: Words are runs of the letters a to z and of the characters U+00C0 to U+00FF, in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
#: Distinct words that a task counts before it passes them on.
COUNTED_TOGETHER = 200_000
#: Rows of a matrix; words of a group that meet in one task; words that a task compares in all, on average.
BLOCK_ROWS, GROUP_WORDS, TASK_WORDS = 256, 2_048, 40_000


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, n): how often every word occurs in the whole texts, with A-Z in lower case. A NULL text has no words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0).cast(pa.large_binary()):
                counts.update(LETTERS.findall((value.as_py() or b"").lower()))
                if len(counts) >= COUNTED_TOGETHER:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _meetings(words: DataFrame) -> DataFrame:
    """Rows of ``words`` once for every task unit in which they may meet a near word.

    ``longer`` is the length of the longer word of a pair, which shares its first (``side`` 0) or last half. A group too
    large for one task is cut into parts, of which every two have a unit; words of one part meet in a unit of their own.
    """
    sides = [F.struct(F.lit(side).alias("side"), F.lit(more).alias("more")) for side in (0, 1) for more in (0, 1)]
    halves = words.select("word", "n", F.inline(F.array(*sides))).withColumn("longer", F.length("word") + F.col("more"))
    half = F.floor(F.col("longer") / 2).cast("int")
    shared = F.when(F.col("side") == 0, F.substring("word", F.lit(1), half)).otherwise(F.substring("word", -half, half))
    keyed = halves.withColumn("shared", F.xxhash64("side", "longer", shared)).drop("more")
    sizes = keyed.groupBy("shared").agg(F.count(F.lit(1)).alias("size"))
    parts = F.ceil(F.col("size") / GROUP_WORDS).cast("int")
    met = keyed.join(sizes.filter("size > 1"), "shared").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    return met.select("word", "n", "side", "longer", "part", (F.col("part") == F.col("other")).alias("own"), F.xxhash64(
        "shared", F.least("part", "other"), F.greatest("part", "other")).alias("unit"))


def _matrix(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int, right: bool) -> np.ndarray:
    """Code points of words, one column for each letter position, padded with zeros."""
    at = np.arange(width)[:, None] - (width - sizes if right else 0)
    inside = (at >= 0) & (at < sizes)
    return np.where(inside, codes[np.where(inside, at + starts, 0)], 0)


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common beginning of every word of one matrix with every word of another."""
    out = np.zeros((left.shape[1], right.shape[1]), dtype=np.int32)
    same = np.ones(out.shape, dtype=bool)
    for a, b in zip(left, right):
        same &= a[:, None] == b[None, :]
        if not same.any():
            break
        out += same
    return out


def near_pairs(words: list[str], side: np.ndarray, longer: np.ndarray, part: np.ndarray, own: np.ndarray,
               unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the words of each near pair that meets here; every pair of a vocabulary is found in one unit only."""
    order = np.lexsort((unit, longer))
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(sizes) - sizes
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    found = [(np.empty(0, dtype=np.int64),) * 2]
    for rows in np.split(order, np.flatnonzero(np.diff(longer[order])) + 1):
        width = int(longer[rows[0]]) if len(rows) else 0
        blocks = [rows[k:k + BLOCK_ROWS] for k in range(0, len(rows), BLOCK_ROWS)]
        for k, a in enumerate(blocks):
            forward, backward = (_matrix(codes, starts[a], sizes[a], width, right) for right in (False, True))
            for b in blocks[k:]:
                if unit[b[0]] > unit[a[-1]]:
                    break
                meet = unit[a][:, None] == unit[b]
                meet &= np.maximum(sizes[a][:, None], sizes[b]) == width
                meet &= own[a][:, None] | (part[a][:, None] != part[b])
                if a is b:
                    meet = np.triu(meet, 1)
                prefix = _common(forward, _matrix(codes, starts[b], sizes[b], width, False))
                suffix = _common(backward[::-1], _matrix(codes, starts[b], sizes[b], width, True)[::-1])
                # A pair that shares both halves meets on either side; the first half's side counts it.
                meet &= (prefix + suffix >= width - 1) & ((side[a][:, None] == 0) | (prefix < width // 2))
                i, j = np.nonzero(meet)
                found.append((a[i], b[j]))
    return tuple(np.concatenate([f[k] for f in found]) for k in (0, 1))


def _best_near(table: pa.Table) -> pa.Table:
    """Per word with near words here: their number, and the most frequent of them (of equals the first in order)."""
    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    left, right = near_pairs(words.to_pylist(), *(table.column(c).to_numpy() for c in ("side", "longer", "part", "own", "unit")))
    word, near = np.concatenate([left, right]), np.concatenate([right, left])
    place = np.empty(len(words), dtype=np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], word))
    at, first, counts = np.unique(word[order], return_index=True, return_counts=True)
    best = near[order][first]
    return pa.table({"word": words.take(pa.array(at)), "n_near": counts.astype(np.int64), "form": words.take(pa.array(best)), "form_n": n[best]})


def _roots(links: DataFrame, folder: str) -> DataFrame:
    """(word, root): the end of the chain of forms from each linked word. Every round doubles the steps taken."""
    spark, k = links.sparkSession, 0
    links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).write.parquet(f"{folder}/0")
    roots = spark.read.parquet(f"{folder}/0")
    while not roots.filter("moved").isEmpty():
        k += 1
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/{k}")
        roots = spark.read.parquet(f"{folder}/{k}")
    return roots.select("word", "root")


def variants(counts: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2) -> DataFrame:
    """Link every word with the spelling that it is likely a variant of.

    ``counts`` has distinct words and how often they occur (``word``, ``n``); words shorter or rarer than the limits, and
    NULLs, are left out. Returns ``word``, ``form`` (the most frequent word one letter away, if ``times`` as frequent, which is above 1; else
    NULL), ``root`` (where following the forms ends; the word itself without a form), ``n``, ``n_near`` (words one letter
    away) and ``form_n``. Of equally frequent near words the first in code-point order is taken.
    """
    spark, folder = counts.sparkSession, run_folder(counts.sparkSession, "spelling")
    counts.filter((F.length("word") >= least_length) & (F.col("n") >= least_count)).select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    tasks = -(-4 * words.count() // TASK_WORDS) or 1
    dealt = _meetings(words).withColumn("task", F.pmod("unit", F.lit(tasks)))
    found = dealt.groupBy("task").applyInArrow(_best_near, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    near = words.join(found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best), "word", "left")
    is_form = -F.col("best.less") >= times * F.col("n")
    near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.form")).alias("form"),
                F.when(is_form, -F.col("best.less")).alias("form_n")).write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    roots = _roots(near.filter(F.col("form").isNotNull()), f"{folder}/roots")
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
