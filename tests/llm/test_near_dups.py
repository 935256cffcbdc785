import random
from collections import defaultdict

import pytest

from tillflow.llm import near_dups
from tests.llm.conftest import lower_ascii, words_of


def _groups(rows, width, percent):
    """Components by comparing every two documents with a common shingle."""
    sets = {}
    for i, text in rows:
        found = words_of(lower_ascii(text))
        runs = [tuple(found[k:k + width]) for k in range(len(found) - width + 1)] or ([tuple(found)] if found else [])
        sets[i] = frozenset(runs)
    up = {i: i for i in sets}

    def find(i):
        while up[i] != i:
            i = up[i]
        return i

    holders = defaultdict(list)
    for i, runs in sets.items():
        common = defaultdict(int)
        for run in runs:
            for j in holders[run]:
                common[j] += 1
            holders[run].append(i)
        for j, n in common.items():
            if 100 * n >= percent * (len(runs) + len(sets[j]) - n):
                a, b = find(i), find(j)
                up[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), find(i)) for i in sets}


@pytest.mark.parametrize(("width", "percent", "block"), [(3, 85, 1024), (5, 80, 1024), (3, 85, 40)])
def test_groups_match_a_full_comparison(spark, documents, monkeypatch, width, percent, block):
    monkeypatch.setattr(near_dups, "TEXT_BLOCK", block)
    monkeypatch.setattr(near_dups, "SKETCH_BLOCK", block)
    random.seed(7)
    base = [f"w{random.randint(0, 400)}" for _ in range(60)]
    rows = []
    for k in range(250):  # a large group in which many similarities lie near the threshold
        words = list(base)
        for _ in range(random.randint(0, 3)):
            words[random.randrange(60)] = "new"
        rows.append((10_000 + k, " ".join(words)))
    rows += [(1, "a B"), (2, "A  b"), (3, "x"), (4, "X"), (5, ""), (6, None), (7, "a b c"), (8, "a b")]
    rows += [(100_000 + r["doc_id"], r["text"]) for r in documents.select("doc_id", "text").collect()]
    found = near_dups.group(spark.createDataFrame(rows, "doc_id long, text string"), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _groups(rows, width, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
