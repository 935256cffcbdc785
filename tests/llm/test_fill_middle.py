import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import fill_middle


def _example(doc_id, text: str) -> tuple:
    """The example by plain Python, on characters."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, plain, order = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or plain % 100 >= 90:
        return n, "plain", None, None, text
    i, j = sorted((a % (n + 1), b % (n + 1)))
    if order % 100 < 20:
        return n, "spm", i, j - i, f"<S>{text[j:]}<P>{text[:i]}<M>{text[i:j]}"
    return n, "psm", i, j - i, f"<P>{text[:i]}<S>{text[j:]}<M>{text[i:j]}"


def test_examples_match_plain_python_and_turn_back(spark):
    random.seed(3)
    parts = ["a", "bc ", "é", "漢", "😀", "\n", "<", "<P", "S>", "<M>", "\x00"]
    texts = ["".join(random.choices(parts, weights=[9] * 9 + [1, 5], k=random.randint(0, 40))) for _ in range(600)]
    texts += [None, "", "漢" * 5_000 + "a" * 90_000 + "😀é" * 7_000, "x", "<S>"]
    rows = [(k if k % 50 else None, t) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("form", F.lit("other"))
    made = fill_middle.arrange(docs).withColumn("restored", fill_middle.restore(F.col("output"), F.col("form")))
    found = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in made.collect()]
    expected = [(d, *_example(d, t or ""), t or "") for d, t in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {f[2] for f in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("widths", [[1], [1, 2], [1, 2, 3, 4], [4] * 400 + [1] * 3_000])
def test_index_finds_every_offset(widths):
    steps = np.array((widths * 20_000)[:20_000])
    random.Random(1).shuffle(steps[5_000:9_000])
    offsets = np.concatenate([[0], np.cumsum(steps)])
    index = fill_middle.RankIndex.fit(offsets)
    assert np.array_equal(index.offset(np.arange(len(offsets))), offsets)
    assert len(index.firsts) < len(offsets) / 64


def test_index_of_one_offset():
    assert fill_middle.RankIndex.fit(np.array([0])).offset(np.array([0])).tolist() == [0]
