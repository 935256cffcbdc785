import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillflow.llm import language_model
from tests.llm.conftest import lower_ascii, words_of


def test_monotone_lists_find_successors():
    rng = np.random.default_rng(1)
    for top in (50, 1 << 20, 1 << 63):
        values = np.unique(rng.integers(0, top, 70_000, dtype=np.uint64))
        queries = np.sort(np.concatenate([values[::7], rng.integers(0, top, 5_000, dtype=np.uint64)]))
        stored = language_model.MonotoneList(values)
        assert np.array_equal(stored.values(), values)
        assert np.array_equal(stored.search(queries), np.searchsorted(values, queries))


@pytest.mark.parametrize("shard_tokens", [3_000_000, 60_000])
def test_scores_match_plain_counts(documents, monkeypatch, shard_tokens):
    monkeypatch.setattr(language_model, "SHARD_TOKENS", shard_tokens)
    tokens = {r["doc_id"]: [*words_of(lower_ascii(r["text"])), "\n"] for r in documents.collect()}
    trained = [t for i, t in tokens.items() if i % 5]
    single = Counter(w for t in trained for w in t)
    double = Counter(p for t in trained for p in zip(["\n", *t], t))
    n, v = single.total(), len(single)
    held_out = [0.0, 0.0]
    for row in language_model.score(documents.select("doc_id", "text"), F.col("doc_id") % 5 != 0).collect():
        text = tokens[row["doc_id"]]
        base = sum(math.log10((single[w] + 0.5) / (n + 0.5 * (v + 1))) for w in text)
        model = 0.0
        for before, w in zip(["\n", *text], text):
            share = (single[w] - language_model.DISCOUNT) / n if single[w] else language_model.DISCOUNT * v / n
            model += math.log10((double[before, w] + language_model.PRIOR * share) / (single[before] + language_model.PRIOR))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(text), sum(w in single for w in text), n)
        assert row["base_score"] == pytest.approx(base)
        assert row["score"] == pytest.approx(model, abs=2e-4 * len(text))
        if row["doc_id"] % 5 == 0:
            held_out[0] += row["base_score"]
            held_out[1] += row["score"]
    assert held_out[1] > held_out[0]
