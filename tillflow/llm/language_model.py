"""Score texts with a word model trained on a part of the same corpus.

The model is a smoothed bigram model: a word's probability after another is its
count there, topped up with ``PRIOR`` draws from the word frequencies. What it
gathers grows with the corpus, so it is never held in one place. Words are spread
over shards by their fingerprint; a shard has the counts of its words and of
the words before them, as a trie in compact levels on disk:

* level 0: the words' fingerprints, their counts, and pointers to their contexts;
* level 1: the contexts of each word, with the quantised gain that a word has from standing there.

Fingerprints and pointers are monotone and stored in Elias-Fano form, a few bits each.
Contexts are searched relative to their word: the search runs through the levels once,
in the order of the sorted queries.

A text's log-probability is a sum over its words in which every term needs one shard
only. So each shard returns partial sums per text, and no text is ever joined with the model.
"""

from __future__ import annotations

import math
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import SPACE, slices
from tillflow.session import run_folder

#: Draws from the word frequencies that are added to the counts after each word.
PRIOR = 200.0
#: Part of each word's count that goes to unknown words.
DISCOUNT = 0.5
#: Tokens whose counts one shard holds, about.
SHARD_TOKENS = 2_000_000
#: Bytes of text that one task turns into queries together.
TEXT_BYTES = 4 << 20

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text, and for what is before its first word
_CONTEXT_BITS = 40
_STEP = 2.0 ** -12  # of quantised gains
_BLOCK = 1 << 15


class MonotoneList:
    """Sorted integers in Elias-Fano form on a memory-mapped file, read in blocks."""

    def __init__(self, values: np.ndarray):
        self.n = len(values)
        spread = int(values[-1]) // self.n if self.n else 0
        self.width = -(-spread.bit_length() // 8)  # low bits, in whole bytes
        shift = np.uint64(8 * self.width)
        values = values.astype("<u8")
        low = values.view(np.uint8).reshape(-1, 8)[:, :self.width]
        high = (values >> shift if self.width < 8 else np.zeros_like(values)).astype(np.int64)
        ones = high + np.arange(self.n)
        bits = np.zeros((int(ones[-1]) if self.n else 0) + 1, dtype=bool)
        bits[ones] = True
        self.firsts, self.places = values[::_BLOCK].copy(), np.append(ones[::_BLOCK], len(bits))
        self.low, self.high = mapped(low), mapped(np.packbits(bits))

    def block(self, k: int) -> np.ndarray:
        """Values number ``k * _BLOCK`` and on."""
        first, last = int(self.places[k]), int(self.places[k + 1])
        bits = np.unpackbits(self.high[first >> 3:(last + 7) >> 3])[first & 7:(first & 7) + last - first]
        ones = np.flatnonzero(bits)
        at = k * _BLOCK
        high = (ones + first - np.arange(at, at + len(ones))).astype(np.uint64)
        out = np.zeros((len(ones), 8), dtype=np.uint8)
        out[:, :self.width] = self.low[at:at + len(ones)]
        low = out.view("<u8").ravel()
        return high << np.uint64(8 * self.width) | low if self.width < 8 else low

    def values(self) -> np.ndarray:
        return np.concatenate([self.block(k) for k in range(len(self.firsts))]) if self.n else np.empty(0, np.uint64)

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Index of the first value not below each of the sorted queries; ``n`` if there is none."""
        out = np.full(len(queries), self.n, dtype=np.int64)
        edges = np.append(np.searchsorted(queries, self.firsts), len(queries))
        out[:edges[0]] = 0
        for k in np.flatnonzero(np.diff(edges)).tolist():
            out[edges[k]:edges[k + 1]] = k * _BLOCK + np.searchsorted(self.block(k), queries[edges[k]:edges[k + 1]])
        return out


def mapped(values: np.ndarray) -> np.ndarray:
    """The array as a memory-mapped file, which goes when the array does."""
    if not values.size:
        return values
    file = tempfile.TemporaryFile()
    out = np.memmap(file, dtype=values.dtype, mode="w+", shape=values.shape)
    out[:] = values
    return out


class Trie:
    """Counts of words and of the words before them, for one shard.

    ``words`` are sorted distinct fingerprints with ``counts``; ``pairs`` are sorted
    distinct (word number << 40 | context) with ``pair_counts``. ``tokens`` is the size of the training text.
    """

    def __init__(self, words, counts, pairs, pair_counts, tokens: int):
        self.words, self.counts = MonotoneList(words), mapped(counts)
        owner = (pairs >> np.uint64(_CONTEXT_BITS)).astype(np.int64)
        self.pointers = MonotoneList(np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.uint64))
        self.contexts = MonotoneList(pairs)
        expected = PRIOR * (counts[owner] - DISCOUNT) / tokens
        self.gains = mapped(np.minimum(np.log10(1 + pair_counts / expected) / _STEP + 0.5, 65535).astype(np.uint16))

    def find(self, words: np.ndarray) -> np.ndarray:
        """Number of each of the sorted words, or -1."""
        at = self.words.search(words)
        known = np.append(self.words.values(), np.uint64(0))
        return np.where((at < self.words.n) & (known[at] == words), at, -1)

    def gain(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """log10 of what each word's probability gains from its context; sorted by word number and context."""
        out = np.zeros(len(words))
        if not self.contexts.n:
            return out
        keys = words.astype(np.uint64) << np.uint64(_CONTEXT_BITS) | contexts
        at = self.contexts.search(keys)
        ends = self.pointers.values().astype(np.int64)[words + 1]  # a successor beyond the word's own contexts is none
        inside = np.flatnonzero(at < ends)
        edges = np.searchsorted(at[inside], np.arange(len(self.contexts.firsts) + 1) * _BLOCK)
        for k in np.flatnonzero(np.diff(edges)).tolist():
            part = inside[edges[k]:edges[k + 1]]
            seen = part[self.contexts.block(k)[at[part] - k * _BLOCK] == keys[part]]
            out[seen] = self.gains[at[seen]] * _STEP
        return out


def _firsts(ranked: np.ndarray) -> np.ndarray:
    """Positions at which a sorted array changes its value, 0 included."""
    return np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.empty(0, np.int64)


def _queries(shards: int):
    """Map texts to one row per slice of texts and shard, with all that the shard must know of the slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in slices(batch.column(2), TEXT_BYTES):
                part = batch.slice(texts.row, len(texts))
                n = np.diff(texts.bounds) + 1
                owner = np.repeat(np.arange(len(texts), dtype=np.uint32), n)
                tokens = np.full(len(owner), END)
                inner = np.ones(len(owner), dtype=bool)
                inner[np.cumsum(n) - 1] = False
                tokens[inner] = texts.word_hashes(fold=True)
                before = np.concatenate([[END], tokens[:-1]]) >> np.uint64(64 - _CONTEXT_BITS)
                words, at = np.unique(tokens, return_inverse=True)
                keys = at.astype(np.uint64) << np.uint64(_CONTEXT_BITS) | before
                order = np.argsort(keys)
                keys, owner = keys[order], owner[order]
                pairs = _firsts(keys)
                distinct = keys[pairs]
                of = (distinct >> np.uint64(_CONTEXT_BITS)).astype(np.int64)
                # The shards are ranges of fingerprints, so each has a range of words, of pairs and of occurrences.
                limits = np.arange(1, shards, dtype=np.float64) * (2.0 ** 64 / shards)
                cut = np.concatenate([[0], np.searchsorted(words, limits.astype(np.uint64)), [len(words)]])
                pair_cut = np.searchsorted(of, cut)
                token_cut = np.append(pairs, len(keys))[pair_cut]
                per_word = np.diff(np.append(np.searchsorted(of, np.arange(len(words))), len(of))).astype(np.uint32)
                per_pair = np.diff(np.append(pairs, len(keys))).astype(np.uint32)
                contexts = distinct.view(np.uint8).reshape(-1, 8)[:, :_CONTEXT_BITS // 8]
                trained = np.packbits(part.column(1).to_numpy(zero_copy_only=False).astype(bool)).tobytes()
                sink = pa.BufferOutputStream()
                columns = part.column(0)
                columns = pa.StructArray.from_arrays(columns.flatten(), [f.name for f in columns.type])  # all may be NULL
                carried = pa.RecordBatch.from_arrays([columns, pa.array(n)], ["carried", "n_tokens"])
                with pa.ipc.new_stream(sink, carried.schema) as writer:
                    writer.write_batch(carried)
                rows = []
                narrow = np.uint16 if len(texts) < 1 << 16 else np.uint32
                for s in range(shards):
                    w, p, t = (slice(c[s], c[s + 1]) for c in (cut, pair_cut, token_cut))
                    if s and w.start == w.stop:
                        continue  # no text of the slice has a word there
                    rows.append((s, task << 32 | number, len(texts), None if s else sink.getvalue().to_pybytes(), trained,
                                 words[w].tobytes(), per_word[w].tobytes(), contexts[p].tobytes(), per_pair[p].tobytes(),
                                 owner[t].astype(narrow).tobytes()))
                number += 1
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()),
                     *(pa.array(c, pa.binary()) for c in columns[3:])], _QUERY_NAMES)
    return run


_QUERY_NAMES = ["shard", "slice", "n", "carried", "trained", "words", "per_word", "contexts", "per_pair", "owners"]
_QUERY_TYPES = ", ".join(f"{c} {t}" for c, t in zip(_QUERY_NAMES, ["int", "long", "int", *["binary"] * 7]))


def _answer(rows: list[dict], tokens: int) -> Iterator[dict]:
    """Train the trie of one shard on its rows, then sum up what it knows of each text."""
    words = [np.frombuffer(row["words"], np.uint64) for row in rows]
    owners = [np.frombuffer(row["owners"], np.uint16 if row["n"] < 1 << 16 else np.uint32) for row in rows]
    per_pair = [np.frombuffer(row["per_pair"], np.uint32) for row in rows]
    known, place = np.unique(np.concatenate(words), return_inverse=True)
    pairs, trained, at = [], [], 0
    for row, own, owner, sizes in zip(rows, words, owners, per_pair):
        raw = np.zeros((len(sizes), 8), dtype=np.uint8)
        raw[:, :_CONTEXT_BITS // 8] = np.frombuffer(row["contexts"], np.uint8).reshape(len(raw), -1)
        number = np.repeat(place[at:at + len(own)].astype(np.uint64), np.frombuffer(row["per_word"], np.uint32))
        at += len(own)
        pairs.append(number << np.uint64(_CONTEXT_BITS) | raw.view(np.uint64).ravel())
        flags = np.unpackbits(np.frombuffer(row["trained"], np.uint8))[owner]
        firsts = np.cumsum(sizes, dtype=np.int64) - sizes
        trained.append(np.add.reduceat(flags, firsts, dtype=np.int32) if len(owner) else np.empty(0, np.int32))
    asked, which = np.unique(np.concatenate(pairs), return_inverse=True)
    del pairs, words, place
    which = which.astype(np.int32)
    pair_counts = np.bincount(which, np.concatenate(trained), len(asked)).astype(np.int64)
    owner = (asked >> np.uint64(_CONTEXT_BITS)).astype(np.int32)
    counts = np.bincount(owner, pair_counts, len(known)).astype(np.int64)

    # The trie holds what occurs in the training texts, with its words numbered anew.
    kept, seen = counts > 0, pair_counts > 0
    low = np.uint64((1 << _CONTEXT_BITS) - 1)
    keys = (np.cumsum(kept) - 1)[owner[seen]].astype(np.uint64) << np.uint64(_CONTEXT_BITS) | asked[seen] & low
    trie = Trie(known[kept], counts[kept], keys, pair_counts[seen], tokens)
    n_words = int(kept.sum())
    del keys, seen, pair_counts

    number = trie.find(known)
    count = np.where(number >= 0, np.append(trie.counts, 0)[number], 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        base = np.where(count > 0, np.log10(count + 0.5), 0)
        single = np.where(count > 0, np.log10(PRIOR * (count - DISCOUNT) / tokens) - np.log10(count + PRIOR), 0)
    model = single[owner]
    found = np.flatnonzero(number[owner] >= 0)
    model[found] += trie.gain(number[owner[found]], asked[found] & low)
    del asked, found
    at = 0
    for row, texts, sizes in zip(rows, owners, per_pair):
        pair = np.repeat(which[at:at + len(sizes)], sizes)
        at += len(sizes)
        touched = np.flatnonzero(np.bincount(texts, minlength=row["n"]))
        sums = [np.bincount(texts, values, row["n"])[touched] for values in ((count > 0)[owner[pair]], base[owner[pair]], model[pair])]
        yield {"shard": row["shard"], "slice": row["slice"], "n_words": n_words, "carried": row["carried"],
               "texts": touched.astype(texts.dtype).tobytes(), "sums": np.concatenate(sums).astype(np.float32).tobytes()}


def _answers(tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        schema = pa.schema([("shard", pa.int32()), ("slice", pa.int64()), ("n_words", pa.int64()),
                            ("carried", pa.binary()), ("texts", pa.binary()), ("sums", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0]["shard"] != row["shard"]:
                    for answer in _answer(held, tokens):
                        yield pa.RecordBatch.from_pylist([answer], schema)
                    held = []
                held.append(row)
        if held:
            for answer in _answer(held, tokens):
                yield pa.RecordBatch.from_pylist([answer], schema)
    return run


def count_tokens(docs: DataFrame, text: str = "text") -> int:
    """Words of all texts, and one end for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += len(batch) + sum(len(texts.spans[0]) for texts in slices(batch.column(0)))
        yield pa.RecordBatch.from_arrays([pa.array([total], pa.int64())], ["n"])

    return docs.select(text).mapInArrow(run, "n long").agg(F.sum("n")).first()[0] or 0


def score(docs: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """Log-probabilities (base 10) of every whole text under a model of the texts that ``train`` marks.

    Returns the other columns of ``docs`` with ``n_tokens`` (words and one end), ``n_known`` (those that
    occur in the training texts), ``train_tokens``, ``base_score`` (word frequencies alone, each count raised by a half) and
    ``score`` (the bigram model; words that it doesn't know share one probability). A NULL text counts as empty:
    it has its end alone. Rows are kept one for one; columns of these names are replaced. Without training texts all scores are NULL.
    """
    spark = docs.sparkSession
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    marked = docs.withColumn("_train", F.coalesce(train, F.lit(False)))
    tokens = count_tokens(marked.filter("_train"), text)
    shards = max(1, math.ceil(tokens / SHARD_TOKENS))
    source = marked.select(F.struct(*(c for c in docs.columns if c != text and c not in added)).alias("carried"), "_train",
                           F.col(text).alias("text"))
    stored = run_folder(spark, "language-model")
    source.mapInArrow(_queries(shards), _QUERY_TYPES).repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(
        _answers(max(tokens, 1)), "shard int, slice long, n_words long, carried binary, texts binary, sums binary").write.parquet(stored)
    answers = spark.read.parquet(stored)
    words = answers.select("shard", "n_words").distinct().agg(F.sum("n_words")).first()[0] or 0
    unknown = math.log10(DISCOUNT * words / tokens) if tokens else 0.0
    whole = math.log10(tokens + 0.5 * (words + 1))

    def combine(rows: pa.Table) -> pa.Table:
        carried = next(c for c in rows.column("carried").to_pylist() if c is not None)
        texts = pa.ipc.open_stream(carried).read_all()
        n = texts.column("n_tokens").to_numpy()
        narrow = np.uint16 if len(n) < 1 << 16 else np.uint32
        totals = np.zeros((3, len(n)))
        for own, sums in zip(rows.column("texts").to_pylist(), rows.column("sums").to_pylist()):
            totals[:, np.frombuffer(own, narrow)] += np.frombuffer(sums, np.float32).reshape(3, -1)
        known, base, model = totals
        missing = n - known
        empty = None if tokens else np.ones(len(n), dtype=bool)
        return pa.Table.from_arrays(
            [texts.column(0), pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)),
             pa.array(np.full(len(n), tokens, dtype=np.int64)),
             pa.array(base + missing * math.log10(0.5) - n * whole, mask=empty), pa.array(model + missing * unknown, mask=empty)],
            ["carried", *added])

    kept = source.schema["carried"].dataType.simpleString()
    return answers.groupBy("slice").applyInArrow(
        combine, f"carried {kept}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    ).select("carried.*", *added)
