"""Operators checked against brute-force versions on rows built here, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillflow.operators.cleaning import first_per_key, last_per_key
from tillflow.operators.graph import connected_components
from tillflow.operators.ranking import count_below
from tillflow.operators.sketches import frequent_items, hash_sample
from tillflow.operators.validation import validate_load


def test_count_below_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([None, *range(40)]) for _ in range(500)] + [7] * 200
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: r.below for r in count_below(df, "v", ranges=5).collect()}
    for i, v in enumerate(values):
        expected = None if v is None else sum(1 for w in values if w is not None and w < v)
        assert got[i] == expected


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (1, "c", 2), (2, None, 5)], "k int, v string, o int")
    assert {r.k: r.v for r in first_per_key(df, ["k"], ["o"]).collect()} == {1: "b", 2: None}
    assert {r.k: r.v for r in last_per_key(df, ["k"], ["o"]).collect()} == {1: "a", 2: None}


def _brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    comp = {n: find(n) for n in nodes}
    roots = {}
    for n, r in comp.items():
        roots.setdefault(r, []).append(n)
    return {n: (min(roots[r]), len(roots[r])) for n, r in comp.items()}


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100, 101), (101, 102), (102, 103)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _brute_components(edges)


def test_frequent_items_bounds(spark):
    rng = random.Random(9)
    items = [1] * 3000 + [2] * 150 + [3] * 95 + [rng.randrange(10, 5000) for _ in range(6755)] + [None] * 50
    df = spark.createDataFrame([(x,) for x in items], "p int").repartition(4)
    got = {r.p: r.est_count for r in frequent_items(df, "p", 0.01, 0.001).collect()}
    n = sum(1 for x in items if x is not None)
    exact = {k: items.count(k) for k in (1, 2, 3)}
    assert 1 in got and 2 in got
    for k, est in got.items():
        true = items.count(k)
        assert true >= 0.009 * n and abs(est - true) <= 0.001 * n
    assert exact[3] < 0.01 * n


def test_hash_sample_is_repeatable_and_key_determined(spark):
    df = spark.range(20000).select(F.col("id").cast("int").alias("SalesID"), (F.col("id") % 7).alias("x"))
    a = {r.SalesID for r in hash_sample(df, "SalesID", 0.01, 42).collect()}
    b = {r.SalesID for r in hash_sample(df.withColumn("x", F.lit(0)), "SalesID", 0.01, 42).collect()}
    assert a == b
    assert abs(len(a) - 200) <= 3 * (0.01 * 0.99 * 20000) ** 0.5 + 1


def test_a_load_is_validated_in_one_pass(spark):
    expected = spark.range(8).select(F.when(F.col("id") < 7, F.col("id") % 5).alias("k"))  # 0 to 4, some twice, and NULL
    loaded = spark.range(9).select(F.when(F.col("id") < 7, F.greatest(F.col("id"), F.lit(2))).alias("k"))  # 2 three times, 3 to 6, NULL twice
    counts = validate_load("sales", expected, loaded, "k")
    assert counts.first().asDict() == {"target": "sales", "expected_keys": 5, "loaded_rows": 9, "null_keys": 2, "duplicate_keys": 1,
                                       "missing_keys": 2, "extra_keys": 2}
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 2
    none = validate_load("sales", expected.limit(0), loaded.limit(0), "k").first()
    assert none.asDict() == {**dict.fromkeys(none.asDict(), 0), "target": "sales"}
