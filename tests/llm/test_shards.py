from dataclasses import replace

from pyspark.sql import functions as F

from tillflow.llm import shards


def test_slots_have_no_gaps_and_a_new_region_alone_gains(documents):
    tree = shards.even_tree(3, 2, 4)
    rows = shards.place(documents, tree, shards.with_new_region(tree)).collect()
    assert len(rows) == documents.count()
    for shard in range(24):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {24}


def test_shares_follow_the_weights_and_moves_stay_in_the_changed_subtree(spark):
    tree = shards.even_tree(2, 2, 2)
    first = tree.branches[0]
    rack = first.branches[0]
    heavier = replace(rack, branches=(replace(rack.branches[0], own_weight=3.0), rack.branches[1]))
    changed = replace(tree, branches=(replace(first, branches=(heavier, first.branches[1])), tree.branches[1]))
    keys = spark.range(100_000).select(shards.shard_of(tree, F.col("id")).alias("old"), shards.shard_of(changed, F.col("id")).alias("new"))
    moves = {(r["old"], r["new"]): r["count"] for r in keys.groupBy("old", "new").count().collect()}
    share = {s: sum(n for (_, new), n in moves.items() if new == s) / 100_000 for s in range(8)}
    assert abs(share[0] - 0.3) < 0.01
    assert all(abs(share[s] - 0.1) < 0.01 for s in range(1, 8))
    assert all(new < 4 for (old, new) in moves if old != new)  # only the first region gains
