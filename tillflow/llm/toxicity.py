"""Toxicity scores from a weighted lexicon.

Texts are folded first: letters that only look Latin, digits written for
letters and letters hidden behind punctuation all read as the plain word. One
Aho-Corasick automaton then finds every lexicon entry in a single pass. Entries
start at a word start; some are whole words, some the stem of a family of words.
Where several match at one place the longest counts, so an exception phrase is
simply a longer entry of weight 0. The summed weight, set against the length of
the text, gives the score.

The lexicon and the scale of the score are learned from labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents that the lexicon is learned from, about; drawn by a hash of their id.
FIT_ROWS = 12_000
#: Entries of the lexicon, the best supported first.
MOST_ENTRIES = 3_000
#: An entry needs this log-likelihood ratio (about one false entry in ten thousand candidates) and this log-odds.
LEAST_EVIDENCE, LEAST_ODDS = 20.0, 1.5
#: Stems have at least and at most so many letters.
STEM = (3, 12)
#: Harmless phrases that hold a lexicon entry.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "class clown", "clown fish", "sore loser")

# Letters of other scripts that look like the Latin letter before them.
_LOOKALIKES = {
    "a": "аα", "b": "ьв", "c": "сϲ", "d": "ԁ", "e": "еεє", "g": "ɡ", "h": "һн", "i": "іιı", "j": "ј", "k": "кκ",
    "l": "ӏ", "m": "м", "n": "п", "o": "оοσ", "p": "рρ", "q": "ԛ", "r": "г", "s": "ѕ", "t": "тτ", "u": "υ", "v": "ѵν",
    "w": "ԝω", "x": "хχ", "y": "уγ", "z": "ᴢ",
}
# Digits and signs written for letters.
_SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}


def _fold_table() -> dict[int, str | None]:
    table: dict[int, str | None] = {c: " " for c in range(128) if not chr(c).isalnum()}
    table |= {ord(c): latin for latin, others in _LOOKALIKES.items() for c in others}
    table |= {0xFF41 + k: chr(97 + k) for k in range(26)}  # full-width letters
    table |= {ord(c): latin for c, latin in _SUBSTITUTES.items()}
    table |= dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))  # invisible: dropped
    return table


_FOLD = _fold_table()


def fold(text: str) -> str:
    """Lower case, look-alikes and substitutes replaced, every sign a space, a space at both ends."""
    return f" {text.lower().translate(_FOLD)} "


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood ratio and log-odds of entries seen in so many toxic and clean documents."""
    total, seen = n_toxic + n_clean, toxic + clean

    def part(observed, expected):
        return observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))

    ratio = 2 * (part(toxic, seen * n_toxic / total) + part(clean, seen * n_clean / total)
                 + part(n_toxic - toxic, (total - seen) * n_toxic / total)
                 + part(n_clean - clean, (total - seen) * n_clean / total))
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return ratio, odds


def entries_of(text: str) -> set[str]:
    """Every possible entry in a text: " word " for a whole word, " stem" for the start of a longer one."""
    found = set()
    for word in set(fold(text).split()):
        found.add(f" {word} ")
        for k in range(STEM[0], min(len(word), STEM[1] + 1)):
            found.add(f" {word[:k]}")
    return found


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            (toxic if label else clean).update(entries_of(text or ""))
    keys = list(toxic.keys() | clean.keys())
    for at in range(0, len(keys), 50_000):
        part = keys[at:at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.string()), pa.array([toxic[k] for k in part], pa.int64()),
             pa.array([clean[k] for k in part], pa.int64())], ["entry", "toxic", "clean"])


class Lexicon:
    """Weighted entries, and the scale that turns matches and length into a score."""

    def __init__(self, weights: dict[str, float], scale: tuple[float, float, float] = (0.0, 1.0, 0.0)):
        self.weights, self.scale, self._automaton = weights, scale, None

    def __getstate__(self):
        return {"weights": self.weights, "scale": self.scale, "_automaton": None}

    def measure(self, text: str | None) -> tuple[float, int, int]:
        """Summed weight of the matches, their number, and the number of words."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.weights.items():
                self._automaton.add_word(entry, (len(entry), weight))
            self._automaton.make_automaton()
        folded = fold(text or "")
        matched = {end - size: weight for end, (size, weight) in self._automaton.iter(folded)} if self.weights else {}
        return sum(matched.values()), sum(w > 0 for w in matched.values()), len(folded.split())

    def score(self, weight: float, words: int) -> float:
        x = self.scale[0] + self.scale[1] * math.log1p(weight) + self.scale[2] * math.log(words + 10)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))


def _scale(weight: np.ndarray, words: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on matches and length, lightly regularised."""
    x = np.column_stack([np.ones(len(weight)), np.log1p(weight), np.log(words + 10)])
    b, prior = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior, x.T @ (toxic - p) - prior @ b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(b.tolist())


def learn(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn a lexicon from (text, toxic) rows; rows without a label are left out.

    Without a toxic and a clean document there is nothing to learn: the lexicon is empty and scores everything 0.
    """
    labelled = labelled.filter(F.col("toxic").isNotNull()).select("text", "toxic")
    n = {bool(r["toxic"]): r["count"] for r in labelled.groupBy((F.col("toxic") != 0).alias("toxic")).count().collect()}
    if len(n) < 2:
        return Lexicon({}, (-30.0, 0.0, 0.0))
    counts = labelled.mapInArrow(_count_entries, "entry string, toxic long, clean long").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    common = counts.filter((F.col("toxic") >= 3) & (F.col("toxic") * n[False] > F.col("clean") * n[True])).orderBy(
        F.desc(F.col("toxic") / (F.col("clean") + 1)), F.desc("toxic"), "entry").limit(20 * MOST_ENTRIES).toPandas()
    common["evidence"], common["odds"] = evidence(
        common["toxic"].to_numpy(float), common["clean"].to_numpy(float), n[True], n[False])
    good = common[(common["evidence"] >= LEAST_EVIDENCE) & (common["odds"] >= LEAST_ODDS)].copy()
    good["size"] = good["entry"].str.len()
    weights: dict[str, float] = {}
    covered: set[str] = set()  # starts of the entries taken so far
    for entry, odds in good.sort_values(["evidence", "size"], ascending=False)[["entry", "odds"]].itertuples(index=False):
        if len(weights) >= MOST_ENTRIES:
            break
        if entry not in covered and not any(entry[:k] in weights for k in range(2, len(entry))):
            weights[entry] = odds
            covered.update(entry[:k] for k in range(2, len(entry) + 1))
    stems = [f"{e} " for e in weights if not e.endswith(" ")]  # the stem as a word of its own is another word
    weights |= dict.fromkeys(stems, 0.0) | {fold(p): 0.0 for p in exceptions}
    lexicon = Lexicon(weights)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [lexicon.measure(t) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.int64()),
                 pa.array([float(bool(y)) for y in batch.column(1).to_pylist()])], ["weight", "words", "toxic"])

    seen = labelled.mapInArrow(measure, "weight double, words long, toxic double").toPandas()
    lexicon.scale = _scale(*(seen[c].to_numpy(float) for c in ("weight", "words", "toxic")))
    return lexicon


def fit_rows(labels: DataFrame, most: int = FIT_ROWS) -> DataFrame:
    """About ``most`` of the labels, chosen by a hash of ``doc_id``; all of them when there are fewer."""
    share = min(1.0, most / max(1, labels.count()))
    return labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Score every whole text: ``score`` (0 to 1), ``predicted`` (1 from ``threshold``), ``n_matches``.

    Returns the other columns of ``docs`` with these; columns of these names are
    replaced. A NULL text counts as empty. Rows are kept one for one.
    """
    added = ["score", "predicted", "n_matches"]
    source = docs.drop(*(c for c in added if c != text))
    source = source.select(F.struct(*(c for c in source.columns if c != text)).alias("carried"), F.col(text).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = known.value
        for batch in batches:
            found = [lexicon.measure(t.as_py()) for t in batch.column(1)]
            scores = [lexicon.score(weight, words) for weight, _, words in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()),
                 pa.array([int(s >= threshold) for s in scores], pa.int32()), pa.array([f[1] for f in found], pa.int64())],
                ["carried", *added])

    kept = source.schema["carried"].dataType.simpleString()
    return source.mapInArrow(run, f"carried {kept}, score double, predicted int, n_matches long").select("carried.*", *added)
