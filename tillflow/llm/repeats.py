"""Remove passages that stand word for word in an earlier document, or earlier in the same one.

Every run of ``window`` words counts, which makes about as many runs as the corpus has words. Most
occur once, so a count-min sketch sorts these out before any run is compared exactly:

1. Documents are dealt into chunks. Each chunk sends a sketch of its distinct runs, in sparse form: a
   32-bit code for each run, which says what counters the run adds to.
2. The sketches are merged, one range of the hash space in each task. The least of a run's counters is
   never below the number of chunks that hold it, so no repeated run is lost.
3. For the runs estimated repeated, the chunks send 96-bit fingerprints with the document's place.
   These are grouped exactly, and every chunk learns which of its runs an earlier document holds.

A chunk sends a run once, however often it occurs there, so a passage that many documents share makes no
large group. Nothing is collected or broadcast, and a task holds one chunk or one range.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.words import Texts, mix, slices

#: Text in a chunk, and runs of words in a range, on average.
CHUNK_BYTES, RANGE_RUNS = 4 << 20, 1 << 20
#: Counters in each row of a merged sketch, and the odd multipliers that choose a run's counter in each row.
SKETCH_WIDTH_BITS, SKETCH_ROWS = 22, (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Bytes of text per word, for the number of ranges.
WORD_BYTES = 6

_BASE = 0xD6E8FEB86659FD93


def run_fingerprints(words: np.ndarray, width: int) -> np.ndarray:
    """A fingerprint for the ``width`` words from each word on, while there are as many.

    Runs of 1, 2, 4... words are made by doubling and joined to the width.
    """
    n = len(words) - width + 1
    out, done, part, length = np.zeros(max(n, 0), dtype=np.uint64), 0, words, 1
    while n > 0 and done < width:
        factor = np.uint64(pow(_BASE, length, 1 << 64))
        if width & length:
            out = out * factor + part[done:done + n]
            done += length
        part = part[:-length] * factor + part[length:] if len(part) > length else part[:0]
        length *= 2
    return mix(out)


class Chunk:
    """The distinct documents of a chunk in the order that decides who is earlier, and their runs of words."""

    def __init__(self, table: pa.Table, window: int):
        ids, marks = table.column("id"), table.column("mark").to_numpy().astype(np.uint64)
        named = ids.is_valid().to_numpy()
        places = ids.fill_null(0).to_numpy().astype(np.uint64) ^ np.uint64(1 << 63)
        # Documents without an id come after all others, in the order of their texts' hashes.
        places = np.where(named, places, marks >> np.uint64(2) | np.uint64(3 << 62))
        order = np.lexsort((marks, places))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (places[order][1:] != places[order][:-1]) | (marks[order][1:] != marks[order][:-1])
        self.row = np.empty(len(order), dtype=np.int64)
        self.row[order] = np.cumsum(new) - 1
        self.places, self.window = places[order][new], window
        self.slices: list[Texts] = list(slices(table.column("text").combine_chunks().take(pa.array(order[new]))))
        keys, self.starts, self.checks, words = [], [], [], 0
        for texts in self.slices:
            hashes, bounds = texts.word_hashes(), texts.bounds
            left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
            starts = np.flatnonzero(left >= window)
            keys.append(run_fingerprints(hashes, window)[starts])
            self.checks.append((run_fingerprints(mix(hashes + np.uint64(1)), window)[starts] >> np.uint64(32)).astype(np.uint32))
            self.starts.append(starts + words)
            words += len(hashes)
        keys, self.starts, self.checks = (np.concatenate(x) for x in (keys, self.starts, self.checks))
        self.words = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(t.bounds) for t in self.slices]))])
        #: Distinct fingerprints in order, and which run is the first with each.
        self.keys, self.first = np.unique(keys, return_index=True)

    def codes(self, ranges: int) -> np.ndarray:
        """Range (upper half) and code within it (lower half) of every distinct run, in order."""
        high, low = self.keys >> np.uint64(32), self.keys & np.uint64(0xFFFFFFFF)
        return high * np.uint64(ranges) + (low * np.uint64(ranges) >> np.uint64(32))

    def kept(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Words and removed words of each document, and the text that is left; ``repeated`` marks distinct runs held earlier."""
        gone = np.ones(len(self.starts), dtype=bool)
        gone[self.first[~repeated]] = False
        edges = np.zeros(self.words[-1] + 1, dtype=np.int64)
        np.add.at(edges, self.starts[gone], 1)
        np.add.at(edges, self.starts[gone] + self.window, -1)
        stays = np.cumsum(edges)[:-1] == 0
        total = np.concatenate([[0], np.cumsum(~stays)])
        removed = total[self.words[1:]] - total[self.words[:-1]]
        left, k = [], 0
        for texts in self.slices:
            raw, offsets = texts.data.tobytes(), texts.offsets.tolist()
            for i, j in zip(offsets, offsets[1:]):
                words = raw[i:j].split()  # at ASCII white space
                left.append(b" ".join(compress(words, stays[self.words[k]:self.words[k + 1]].tolist()) if removed[k] else words))
                k += 1
        return np.diff(self.words), removed, left


def _by_range(chunk: int, located: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row per range, which is the upper half of the ordered ``located`` values, with the bytes of its part of every column."""
    ranges, first = np.unique(located >> np.uint64(32), return_index=True)
    edges = [*first.tolist(), len(located)]
    parts = {name: pa.array([values[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary()) for name, values in columns.items()}
    return pa.table({"chunk": np.full(len(ranges), chunk), "range": ranges.astype(np.int64), **parts})


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)


def _answers(asked: pa.Table, chosen: np.ndarray, values: np.ndarray, sizes: np.ndarray) -> pa.Table:
    """The chosen ones of the values that each row of a range sent, back to its chunk."""
    edges = np.concatenate([[0], np.cumsum(sizes)]).tolist()
    found = [values[i:j][chosen[i:j]].tobytes() for i, j in zip(edges, edges[1:])]
    return pa.table({"chunk": asked.column("chunk"), "range": asked.column("range"), "found": pa.array(found, pa.binary())})


def _merge_sketches(asked: pa.Table) -> pa.Table:
    """Add up the sketches of one range; answers with the codes whose least counter is above one."""
    codes = _joined(asked, "codes", np.uint32)
    least = np.full(len(codes), len(codes), dtype=np.int64)
    for multiplier in SKETCH_ROWS:
        counter = codes * np.uint32(multiplier) >> np.uint32(32 - SKETCH_WIDTH_BITS)
        least = np.minimum(least, np.bincount(counter, minlength=1 << SKETCH_WIDTH_BITS)[counter])
    return _answers(asked, least > 1, codes, np.array([len(c) // 4 for c in asked.column("codes").to_pylist()]))


def _find_earlier(asked: pa.Table) -> pa.Table:
    """Group the runs of one range by their whole fingerprints; answers with the keys that an earlier document holds."""
    keys, checks, places = (_joined(asked, n, t) for n, t in (("keys", np.uint64), ("checks", np.uint32), ("places", np.uint64)))
    order = np.lexsort((places, checks, keys))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (keys[order][1:] != keys[order][:-1]) | (checks[order][1:] != checks[order][:-1])
    later = np.empty(len(order), dtype=bool)
    later[order] = places[order] > places[order][new][np.cumsum(new) - 1]
    return _answers(asked, later, keys, np.array([len(k) // 8 for k in asked.column("keys").to_pylist()]))


def _among(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values, given in order, are wanted."""
    wanted = np.append(np.sort(wanted), np.iinfo(np.uint64).max)
    return wanted[np.searchsorted(wanted[:-1], sorted_values)] == sorted_values if len(wanted) > 1 else np.zeros(len(sorted_values), dtype=bool)


def remove(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``window`` words which also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same document. Runs are judged on the
    texts as given, not on what is left of them. Returns the columns of ``docs`` without ``text``, and ``n_words``,
    ``n_removed`` and ``kept`` (the words left, joined by one space). A NULL text has no words. Documents without
    an id come last, ordered by their texts. Repeated rows count as one document and are all returned alike; rows of
    one id with different texts are ordered by their texts. Columns of these names that ``docs`` already has are replaced.
    """
    names = ["n_words", "n_removed", "kept"]
    carried = [c for c in docs.columns if c != text and c not in names]
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks, ranges = -(-size // CHUNK_BYTES) or 1, -(-size // (WORD_BYTES * RANGE_RUNS)) or 1
    rows = docs.select(F.struct(*carried).alias("carried"), F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("mark"))
    own = F.when(F.col("id").isNull(), F.col("mark")).otherwise(F.xxhash64("id"))
    texts = rows.withColumn("chunk", F.pmod(own, F.lit(chunks))).groupBy("chunk")

    def sketch(table: pa.Table) -> pa.Table:
        codes = Chunk(table, window).codes(ranges)
        return _by_range(table.column("chunk")[0].as_py(), codes, codes=codes.astype(np.uint32))

    def suspects(table: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        codes = chunk.codes(ranges)
        sizes = [len(f) // 4 for f in found.column("found").to_pylist()]
        repeated = np.repeat(found.column("range").to_numpy().astype(np.uint64), sizes) << np.uint64(32) | _joined(found, "found", np.uint32)
        at = np.flatnonzero(_among(codes, repeated))
        first = chunk.first[at]
        doc = np.searchsorted(chunk.words, chunk.starts[first], side="right") - 1
        return _by_range(table.column("chunk")[0].as_py(), codes[at], keys=chunk.keys[at], checks=chunk.checks[first], places=chunk.places[doc])

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        chunk = Chunk(table, window)
        n_words, removed, left = chunk.kept(_among(chunk.keys, _joined(found, "found", np.uint64)))
        return pa.table({"carried": table.column("carried"), "n_words": n_words[chunk.row], "n_removed": removed[chunk.row],
                         "kept": pa.array(left, pa.string()).take(pa.array(chunk.row))})

    answer = "chunk long, range long, found binary"
    repeated = texts.applyInArrow(sketch, "chunk long, range long, codes binary").groupBy("range").applyInArrow(_merge_sketches, answer)
    asked = texts.cogroup(repeated.groupBy("chunk")).applyInArrow(suspects, "chunk long, range long, keys binary, checks binary, places binary")
    earlier = asked.groupBy("range").applyInArrow(_find_earlier, answer)
    schema = T.StructType([rows.schema["carried"]]).add("n_words", "long").add("n_removed", "long").add("kept", "string")
    return texts.cogroup(earlier.groupBy("chunk")).applyInArrow(cut, schema).select("carried.*", *names)
