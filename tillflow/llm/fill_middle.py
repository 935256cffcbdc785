"""Turn texts into fill-in-the-middle examples, so that a model learns to write what stands between two parts.

Each text is cut at two random places, counted in characters. Texts lie in memory as UTF-8,
where a character takes one to four bytes, so a cut's byte has to be looked up. The lookup is a
learned index: straight lines are fitted to the first bytes of all characters, each line as long as it
stays within ``MOST_ERROR`` bytes of them, and what a line misses is stored as one byte per
character. A cut is predicted by its line and then put right by the stored difference.

The draws depend on the document's id and the seed alone, so a rerun gives the same examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many stay plain, and how many of the others start with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20
#: Differences are stored in one signed byte.
MOST_ERROR = 127


@dataclass(frozen=True)
class RankIndex:
    """Where the character of each rank starts: a line for every run of ranks, and the differences from the lines."""

    firsts: np.ndarray
    starts: np.ndarray
    slopes: np.ndarray
    missed: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray) -> RankIndex:
        """Index increasing offsets that lie one to four bytes apart.

        A line that misses by too much is halved. One over 128 offsets can't miss by more than 96 bytes, so this ends.
        """
        ranks, edges = np.arange(len(offsets)), np.array([0, len(offsets)])
        while True:
            firsts, lasts = edges[:-1], edges[1:] - 1
            slopes = (offsets[lasts] - offsets[firsts]) / np.maximum(lasts - firsts, 1)
            line = np.repeat(np.arange(len(firsts)), np.diff(edges))
            missed = offsets - _on_line(ranks, firsts[line], offsets[firsts][line], slopes[line])
            wide = np.maximum.reduceat(np.abs(missed), firsts) > MOST_ERROR
            if not wide.any():
                return cls(firsts, offsets[firsts], slopes, missed.astype(np.int8))
            edges = np.sort(np.concatenate([edges, (edges[:-1] + edges[1:])[wide] // 2]))

    def offset(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.firsts, ranks, side="right") - 1
        return _on_line(ranks, self.firsts[line], self.starts[line], self.slopes[line]) + self.missed[ranks]


def _on_line(ranks: np.ndarray, first: np.ndarray, start: np.ndarray, slope: np.ndarray) -> np.ndarray:
    return start + np.rint((ranks - first) * slope).astype(np.int64)


def _draws(doc_id: str, seed: int) -> Column:
    """Four random numbers of 32 bits, by id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)))


def arrange(docs: DataFrame, seed: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every whole text into prefix, middle and suffix, and put the middle last.

    Returns the columns of ``docs`` without ``text``, and ``n`` (characters), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``. Form ``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm``
    is ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, and ``plain`` the text as it stands, with NULL
    for both lengths. Empty texts and texts that hold one of the marks stay plain. A NULL text counts as
    empty, a NULL id as an empty one. Rows are kept one for one, and repeated rows are cut alike;
    columns of these names that ``docs`` already has are replaced.
    """
    added = "n long, form string, prefix_chars long, middle_chars long, output string"
    names = [part.split()[0] for part in added.split(", ")]
    carried = [c for c in docs.columns if c != text and c not in names]
    source = docs.select(F.struct(*carried).alias("carried"), _draws(doc_id, seed).alias("draws"), F.col(text).alias("text"))
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = batch.column(1).flatten().to_numpy().reshape(-1, 4)
            for texts in slices(batch.column(2)):
                draws = drawn[texts.row:texts.row + len(texts)]
                begins = (texts.data & 0xC0) != 0x80
                n = texts.totals(begins)
                index = RankIndex.fit(np.append(np.flatnonzero(begins), len(texts.data)))
                ranks = np.sort(draws[:, :2] % (n[:, None] + 1), axis=1)
                cuts = index.offset(ranks + (np.cumsum(n) - n)[:, None]).tolist()
                edges, raw = texts.offsets.tolist(), texts.data.tobytes()
                plain = (n == 0) | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
                suffix_first = draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT
                output = []
                for i, (cut, end) in enumerate(cuts):
                    whole = raw[edges[i]:edges[i + 1]]
                    if plain[i] or any(m in whole for m in marks):
                        plain[i] = True
                        output.append(whole)
                        continue
                    before, middle, after = raw[edges[i]:cut], raw[cut:end], raw[end:edges[i + 1]]
                    parts = (marks[1], after, marks[0], before) if suffix_first[i] else (marks[0], before, marks[1], after)
                    output.append(b"".join((*parts, marks[2], middle)))
                form = np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), pa.array(n), pa.array(form, pa.string()),
                     pa.array(ranks[:, 0], mask=plain), pa.array(ranks[:, 1] - ranks[:, 0], mask=plain),
                     pa.array(output, pa.string())], ["carried", *names])

    kept = source.schema["carried"].dataType.simpleString()
    return source.mapInArrow(run, f"carried {kept}, {added}").select("carried.*", *names)


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
