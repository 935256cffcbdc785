"""Assign rows to shards by descending a tree of weighted hash draws.

Shards lie in racks, racks in regions. At each level every branch draws a number
from the key's hash, scaled by the branch's weight, and the best draw is taken;
a branch gets its weight's share of the keys. A branch whose weight grows can only
win keys, never trade them between other branches, so rows move only into or
within the subtrees whose weights changed. A key's path depends on nothing but
the key and the weights.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import run_folder


@dataclass(frozen=True)
class Branch:
    """A region or rack with branches, or a shard without; ``weight`` of an inner branch is the sum of its shards'."""

    name: str
    branches: tuple[Branch, ...] = ()
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(b.weight for b in self.branches) if self.branches else self.own_weight

    @property
    def n_shards(self) -> int:
        return sum(b.n_shards for b in self.branches) if self.branches else 1


def even_tree(regions: int, racks: int, shards: int) -> Branch:
    """A tree of equal shards: so many regions, racks in each and shards in each rack."""
    return Branch("all", tuple(
        Branch(f"region {r}", tuple(
            Branch(f"rack {r}.{k}", tuple(Branch(f"shard {r}.{k}.{s}") for s in range(shards)))
            for k in range(racks)))
        for r in range(regions)))


def with_new_region(tree: Branch, weight: float = 1.0) -> Branch:
    """The tree with one more shard, in a region and rack of its own: it alone gains rows. Its number is the next free one."""
    n = len(tree.branches)
    rack = Branch(f"rack {n}.0", (Branch(f"shard {n}.0.0", (), weight),))
    return Branch(tree.name, (*tree.branches, Branch(f"region {n}", (rack,))))


def shard_of(tree: Branch, *key: Column) -> Column:
    """Number of the shard that a key belongs to; shards are numbered from 0 in tree order."""

    def draw(branch: Branch) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*key, F.lit(branch.name)), 11)
        return -F.log((bits + 0.5) / float(1 << 53)) / branch.weight

    def descend(branch: Branch, first: int) -> Column:
        if not branch.branches:
            return F.lit(first)
        weighty = [b for b in branch.branches if b.weight > 0]
        won = F.array_min(F.array(*(F.struct(draw(b).alias("draw"), F.lit(k).alias("k"))
                                    for k, b in enumerate(branch.branches) if b in weighty)))["k"]
        firsts = [first + sum(b.n_shards for b in branch.branches[:k]) for k in range(len(branch.branches))]
        if not any(b.branches for b in branch.branches):
            return won + first
        out = None
        for k, b in enumerate(branch.branches):
            out = (F.when(won == k, descend(b, firsts[k])) if out is None
                   else out.when(won == k, descend(b, firsts[k])))
        return out

    return descend(tree, 0).cast("int")


def place(docs: DataFrame, tree: Branch, grown: Branch | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot of every row.

    Returns ``key``, ``size`` (UTF-8 bytes of the text, 8 more for the key),
    ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps within the shard) and
    ``grown_shard``, the place in the ``grown`` tree (NULL without one). A NULL text
    has no bytes and the checksum 0. Rows with a NULL key share a shard. Repeated rows
    each get a slot.
    """
    spark = docs.sparkSession
    stored = run_folder(spark, "shards")
    docs.select(
        F.col(key),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        shard_of(tree, F.col(key)).alias("shard"),
        (shard_of(grown, F.col(key)) if grown else F.lit(None)).cast("int").alias("grown_shard"),
        F.spark_partition_id().alias("part"),
    ).write.parquet(stored)
    placed = spark.read.parquet(stored)
    # Slots are counted within the rows that one task placed, then moved on by the tasks before it.
    before = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "part", F.expr("sum(n) OVER (PARTITION BY shard ORDER BY part) - n").alias("before"))
    within = F.expr("row_number() OVER (PARTITION BY shard, part ORDER BY text_crc32) - 1")
    return placed.withColumn("slot", within).join(before, ["shard", "part"]).select(
        key, "size", "text_crc32", "shard", (F.col("slot") + F.col("before")).cast("long").alias("slot"), "grown_shard")
