"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with equal shingle sets are one class from the start, however many there are.
2. Each class gets a HyperMinHash sketch: 120 registers, each the least hash of the set
   under one hash function, stored as its count of leading zeros and ten mantissa bits.
3. Bands of registers are compared. Within the classes that share a band, the share
   of equal registers, corrected for chance collisions of the short registers, estimates the
   similarity. Estimates well below the threshold still count here, so that no link is lost.
4. Within each component of those rough links the full sets are compared.

Tasks return no pairs, only a link from each member to the smallest id it is
connected with, so the output stays linear in a group's size. A group too large for one
task is cut into blocks, and every two blocks meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import Texts, mix, slices, windows
from tillflow.operators.graph import connected_components
from tillflow.session import run_folder

REGISTERS, MANTISSA_BITS = 120, 10
#: Two different hashes give the same register about this often.
COLLISION = 2.0 ** -MANTISSA_BITS / 3
#: Ways to cut the registers into bands: rows of a band. The widest that misses fewer than one link in a million is used.
BAND_ROWS = (6, 5, 4, 3, 2, 1)
#: Estimates this far below the threshold are still compared: five standard errors.
MARGIN = 0.18
#: Members of a group that one task compares with as many others.
SKETCH_BLOCK, TEXT_BLOCK = 4096, 1024

_MULTIPLIERS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_MASKS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64))


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, and where each text's begin: text i has ``keys[bounds[i]:bounds[i + 1]]``.

    A text of fewer words than ``width`` has its whole word sequence as its one shingle.
    """
    hashes, bounds = texts.word_hashes(fold=True), texts.bounds
    keys, starts = windows(hashes, bounds, width)
    edges = np.searchsorted(starts, bounds)
    sizes = np.diff(bounds)
    sets = [np.unique(keys[edges[i]:edges[i + 1]]) for i in range(len(texts))]
    for i in np.flatnonzero((sizes > 0) & (sizes < width)).tolist():
        whole, _ = windows(hashes[bounds[i]:bounds[i + 1]], np.array([0, sizes[i]]), int(sizes[i]))
        sets[i] = mix(whole + np.uint64(sizes[i]))
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def sketch(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of non-empty sets, one row each."""
    least = np.empty((len(bounds) - 1, REGISTERS), dtype=np.uint64)
    for k in range(REGISTERS):
        least[:, k] = np.minimum.reduceat((keys ^ _MASKS[k]) * _MULTIPLIERS[k], bounds[:-1])
    least |= np.uint64(1)
    zeros = (63 - np.floor(np.log2(least.astype(np.float64)))).clip(0).astype(np.uint64)
    mantissa = (least << zeros << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    return (zeros << np.uint64(MANTISSA_BITS) | mantissa).astype(np.uint16)


def similarity(equal: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, without those equal by chance."""
    return (equal / REGISTERS - COLLISION) / (1 - COLLISION)


def band_rows(percent: int) -> int:
    """Registers in a band, so that sets of this similarity share one band but for a chance of one in a million."""
    return next(r for r in BAND_ROWS if (1 - (percent / 100) ** r) ** (REGISTERS // r) < 1e-6 or r == 1)


class _Stars:
    """Union-find over positions; remembers the smallest id of each set."""

    def __init__(self, ids: np.ndarray):
        self.ids, self.up = ids, np.arange(len(ids))

    def find(self, i: int) -> int:
        up = self.up
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        for i, j in zip(left.tolist(), right.tolist()):
            i, j = self.find(i), self.find(j)
            if i != j:
                i, j = (i, j) if self.ids[i] <= self.ids[j] else (j, i)
                self.up[j] = i

    def flatten(self) -> np.ndarray:
        while not np.array_equal(above := self.up[self.up], self.up):
            self.up = above
        return self.up

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        to = self.ids[self.flatten()]
        moved = to != self.ids
        return self.ids[moved], to[moved]


def _in_units(members: DataFrame, group: str, size: Column, block: int) -> DataFrame:
    """Rows with the ``unit`` in which they are compared: one per group, or one per two blocks of a large group."""
    blocks = F.ceil(size / block).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    others = F.explode(F.sequence(F.lit(0), blocks - 1))
    return members.withColumn("_own", own).withColumn("_other", others).withColumn(
        "unit", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other")


def _linked(units: DataFrame, link: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Apply ``link`` to whole units, given as batches sorted by ``unit``; returns its links as (src, dst)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def out(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in link(rows)], ["src", "dst"])

        for batch in batches:
            if not len(batch):
                continue
            unit = batch.column(0).to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(unit, unit[-1]))  # the last unit may go on in the next batch
            if cut or held and held[-1].column(0)[-1].as_py() != unit[0]:
                if cut:
                    held.append(batch.slice(0, cut))
                yield out(held)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield out(held)

    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(run, "src long, dst long")


def _link_sketches(least: float, percent: int) -> Callable:
    def link(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit, ids, sizes = (rows.column(k).to_numpy(zero_copy_only=False) for k in range(3))
        registers = np.frombuffer(b"".join(rows.column(3).to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)
        stars = _Stars(ids)
        step, first = 1, np.arange(len(ids) - 1)
        while len(first := first[first < len(ids) - step]):
            first = first[unit[first] == unit[first + step]]  # units are sorted: once apart, always apart
            root = stars.flatten()
            near = first[root[first] != root[first + step]]
            small, large = np.sort([sizes[near], sizes[near + step]], axis=0)
            near = near[100 * small >= percent * large]
            for at in range(0, len(near), 8192):
                part = near[at:at + 8192]
                alike = similarity((registers[part] == registers[part + step]).sum(axis=1)) >= least
                stars.join(part[alike], part[alike] + step)
            step += 1
        return stars.links()
    return link


def _link_texts(width: int, percent: int) -> Callable:
    def link(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit, ids = (rows.column(k).to_numpy(zero_copy_only=False) for k in range(2))
        found = []
        sets = [shingle_sets(texts, width) for texts in slices(rows.column(2))]
        keys = np.concatenate([k for k, _ in sets])
        lengths = np.concatenate([np.diff(b) for _, b in sets])
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        edges = np.concatenate([[0], np.flatnonzero(np.diff(unit)) + 1, [len(unit)]])
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            size = lengths[low:high]
            _, place = np.unique(keys[bounds[low]:bounds[high]], return_inverse=True)
            at = bounds[low:high] - bounds[low]
            present = np.zeros(len(place), dtype=np.int32)
            stars = _Stars(ids[low:high])
            for i in range(high - low - 1):
                mine = place[at[i]:at[i] + size[i]]
                present[mine] = 1
                common = np.add.reduceat(present[place[at[i + 1]:]], at[i + 1:] - at[i + 1])
                present[mine] = 0
                alike = np.flatnonzero(100 * common >= percent * (size[i] + size[i + 1:] - common)) + i + 1
                stars.join(np.full(len(alike), i), alike)
            found.append(stars.links())
        return tuple(np.concatenate([f[k] for f in found]) for k in (0, 1))
    return link


def group(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose shingle sets have ``100 * intersection >= percent * union``, over any chain of links.

    Returns ``doc_id``, ``n_shingles`` (distinct shingles of ``width`` words),
    ``component_id`` (the smallest id reachable, its own included) and ``kept`` (true for the document with that id).
    A NULL or wordless text has no shingles and is linked with nothing, and so is a document without an id.
    Repeated rows are returned as often as they come.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = band_rows(percent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                keys, bounds = shingle_sets(texts, width)
                sizes = np.diff(bounds)
                filled = np.flatnonzero(sizes)
                sums, others = np.zeros(len(texts), dtype=np.uint64), np.zeros(len(texts), dtype=np.uint64)
                registers: list[bytes | None] = [None] * len(texts)
                if len(filled):
                    edges = np.append(bounds[filled], bounds[-1])
                    sums[filled] = np.add.reduceat(keys, edges[:-1])
                    others[filled] = np.add.reduceat(mix(keys), edges[:-1])
                    for i, row in zip(filled.tolist(), sketch(keys, edges)):
                        registers[i] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.row, len(texts)), pa.array(sizes, pa.int64()),
                     pa.array(sums.view(np.int64)), pa.array(others.view(np.int64)), pa.array(registers, pa.binary())],
                    ["id", "n", "set_a", "set_b", "registers"])

    stored = run_folder(spark, "near-dups")
    source.mapInArrow(read, "id long, n long, set_a long, set_b long, registers binary").write.parquet(f"{stored}/sets")
    sets = spark.read.parquet(f"{stored}/sets")
    copies = ["n", "set_a", "set_b"]
    filled = sets.filter((F.col("n") > 0) & F.col("id").isNotNull())
    filled.groupBy(*copies).agg(F.min("id").alias("first")).write.parquet(f"{stored}/classes")
    classes = spark.read.parquet(f"{stored}/classes")

    sketches = filled.join(classes.select(*copies, F.col("first").alias("id")), [*copies, "id"], "left_semi")
    bands = F.array(*(F.xxhash64(F.lit(b), F.expr(f"substring(registers, {2 * rows * b + 1}, {2 * rows})"))
                      for b in range(REGISTERS // rows)))
    banded = sketches.select("id", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > 1)
    meeting = _in_units(banded.join(shared, "band"), "band", F.col("members"), SKETCH_BLOCK).select("id", "unit")
    rough = _linked(meeting.join(sketches.select("id", "n", "registers"), "id").select("unit", "id", "n", "registers"),
                    _link_sketches(percent / 100 - MARGIN, percent))
    groups = connected_components(rough).select(F.col("node").alias("id"), "component", "size")
    texts = _in_units(source.join(groups, "id"), "component", F.col("size"), TEXT_BLOCK).select("unit", "id", "text")
    found = connected_components(_linked(texts, _link_texts(width, percent))).select(
        F.col("node").alias("first"), "component")

    named = classes.join(found, "first", "left").select(*copies, F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return sets.select("id", *copies).join(named, copies, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), component).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
