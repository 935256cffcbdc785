"""Words of many texts at once, as NumPy arrays over the texts' UTF-8 bytes.

A word is a run of bytes other than ASCII white space (0x20 and 0x09 to 0x0D).
Texts arrive as Arrow columns; their bytes are scanned in place, so no Python
object is made per word. Each word gets a 64-bit fingerprint that depends on
its bytes alone: two words, or two texts on two machines, agree exactly when
the words do (but for one chance in about 2**64 per pair).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text scanned together; a longer text is taken alone.
SLICE_BYTES = 1 << 21
#: Bytes hashed in one step; bounds the working memory also within a long text.
STEP_BYTES = 1 << 19

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(*parts: np.ndarray) -> np.ndarray:
    """One fingerprint for a sequence of fingerprints; the order matters."""
    out = np.zeros_like(parts[0])
    for part in parts:
        out = mix(out * np.uint64(31) + part + _BASE)
    return out


@lru_cache(maxsize=2)
def _byte_values(fold: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold:  # A-Z count as a-z
        values[65:91] = values[97:123]
    return values


def _inverse(odd: int) -> int:
    return pow(odd, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base up to n, and their inverses modulo 2**64."""
    up, down = np.full(n, _BASE, dtype=np.uint64), np.full(n, _inverse(int(_BASE)), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """Fingerprints of data[start:end] for runs in order that do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    values, at = _byte_values(fold), 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + STEP_BYTES, side="right")))
        size = int(ends[to - 1] - low)
        up, down = _powers(max(STEP_BYTES, 1 << (size - 1).bit_length()))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(values[data[low:low + size]] * up[:size], out=sums[1:])
        first, last = starts[at:to] - low, ends[at:to] - low
        out[at:to] = mix((sums[last] - sums[first]) * down[first])
        at = to
    return out


@dataclass
class Texts:
    """Consecutive rows of an Arrow column: ``data[offsets[i]:offsets[i + 1]]`` is the text of row ``row + i``."""

    row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def _runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs of marked bytes; no run crosses the end of a text."""
        if not len(inside):
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
        before[edge], after[edge - 1] = False, False
        return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions where words start and end."""
        return self._runs(~SPACE[self.data])

    @cached_property
    def bounds(self) -> np.ndarray:
        """Words ``bounds[i]`` to ``bounds[i + 1]`` belong to text i."""
        return np.searchsorted(self.spans[0], self.offsets)

    def word_hashes(self, fold: bool = False) -> np.ndarray:
        """A fingerprint per word; ``fold`` lower-cases A-Z first."""
        return hash_runs(self.data, *self.spans, fold)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and fingerprints of the non-empty lines."""
        starts, ends = self._runs(self.data != 0x0A)
        return starts, ends, hash_runs(self.data, starts, ends, False)

    def totals(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        sums = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(marked, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in order, cut between texts into parts of about ``limit`` bytes; NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        to = min(to, len(column))
        yield Texts(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks every key that occurs at least twice."""
    out = np.zeros(len(keys), dtype=bool)
    order = np.argsort(keys)
    ranked = keys[order]
    same = np.flatnonzero(ranked[1:] == ranked[:-1])
    out[order[same]] = out[order[same + 1]] = True
    return out


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``width`` consecutive words, and the word each starts at; none spans two texts."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out = out * _BASE + hashes[k:n + k]
    inside = np.ones(n, dtype=bool)
    for k in range(1, width):
        ends = bounds[1:-1] - k
        inside[ends[(ends >= 0) & (ends < n)]] = False
    starts = np.flatnonzero(inside)
    return mix(out[starts]), starts
