import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import repeats
from tests.llm.conftest import words_of


def _kept(docs: list[tuple], window: int) -> list[tuple]:
    """Removal by plain Python: a dictionary of the first start of every run."""
    first, out = {}, []
    for doc_id, text in sorted(docs):
        words = words_of(text)
        gone = set()
        for i in range(len(words) - window + 1):
            if first.setdefault(tuple(words[i:i + window]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def _corpus() -> list[tuple]:
    random.seed(5)
    passages = [" ".join(random.choices("abcdefgh", k=random.randint(4, 30))) for _ in range(12)]
    texts = [None, "", " \n", "a a a a a a a a a a a a", "é 漢\x85b c d e f g"]
    for _ in range(300):
        own = "\t".join(random.choices("abcdefghé", k=random.randint(0, 60)))
        texts.append(f"{own}\n{random.choice(passages)}  {own[:40]}" if random.random() < 0.7 else own)
    texts += ["one common passage of some words that comes again and again"] * 150
    random.shuffle(texts)
    return [(k * 7 % 1009 - 400, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("window,chunk_bytes", [(5, 1 << 22), (5, 700), (8, 700)])
def test_removal_matches_plain_python(spark, monkeypatch, window, chunk_bytes):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(repeats, "RANGE_RUNS", max(chunk_bytes // 7, 50))
    docs = _corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("kept", F.lit("other")).withColumn("id", F.lit(9))
    found = repeats.remove(frame, window).collect()
    assert sorted((r.doc_id, r.n_words, r.n_removed, r.kept) for r in found) == _kept(docs, window)
    assert {r.id for r in found} == {9}


def test_sketches_lose_no_repeated_run(monkeypatch):
    # A sketch far too small for its runs overestimates, but still reports every repeated one.
    import pyarrow as pa
    monkeypatch.setattr(repeats, "SKETCH_WIDTH_BITS", 6)
    codes = [np.arange(100, dtype=np.uint32) * 77, np.arange(50, 300, dtype=np.uint32) * 77]
    asked = pa.table({"chunk": [0, 1], "range": [0, 0], "codes": pa.array([c.tobytes() for c in codes], pa.binary())})
    found = [set(np.frombuffer(f, dtype=np.uint32).tolist()) for f in repeats._merge_sketches(asked).column("found").to_pylist()]
    assert all(found[k] >= set(codes[0].tolist()) & set(codes[1].tolist()) for k in range(2))


def test_repeated_rows_and_missing_ids(spark):
    same = "a b c d e f"
    docs = spark.createDataFrame([(1, same), (1, same), (None, same), (None, same), (2, "x " + same)], "doc_id long, text string")
    found = sorted(((r.doc_id, r.n_removed, r.kept) for r in repeats.remove(docs, 5).collect()), key=repr)
    assert found == sorted([(1, 0, same), (1, 0, same), (None, 6, ""), (None, 6, ""), (2, 6, "x")], key=repr)


@pytest.mark.parametrize("width", [1, 2, 5, 8, 20])
def test_equal_runs_have_equal_fingerprints(width):
    words = np.tile(np.arange(1, 31, dtype=np.uint64) ** np.uint64(5), 3)
    found = repeats.run_fingerprints(words, width)
    assert len(found) == 91 - width and np.array_equal(found[:30], found[30:60]) and len(np.unique(found)) == 30
