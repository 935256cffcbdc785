import random
import re
from collections import Counter

import pytest

from tillflow.llm import spelling
from tests.llm.conftest import lower_ascii


def _one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(counts: dict[str, int]) -> list[tuple]:
    """The same by comparing every two words."""
    forms, out = {}, {}
    for word, n in counts.items():
        near = sorted((w for w in counts if _one_edit(word, w)), key=lambda w: (-counts[w], w))
        form = near[0] if near and counts[near[0]] >= 2 * n else None
        forms[word], out[word] = form, (form, n, len(near), counts.get(form))
    rows = []
    for word, (form, n, n_near, form_n) in out.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, form, root, n, n_near, form_n))
    return sorted(rows)


def _counts() -> dict[str, int]:
    random.seed(8)
    words = {"".join(random.choices("abé", k=random.randint(5, 8))) for _ in range(500)}
    chain = ["aaaaa" + "c" * k for k in range(9)]
    return {w: random.choice([3, 3, 4, 9, 20]) for w in words} | {w: 3 * 2 ** k for k, w in enumerate(chain)} | {"x" * 3_000: 3, "x" * 3_001: 6}


@pytest.mark.parametrize("group,task", [(2_048, 40_000), (20, 300)])
def test_variants_match_a_full_comparison(spark, monkeypatch, group, task):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group)
    monkeypatch.setattr(spelling, "TASK_WORDS", task)
    monkeypatch.setattr(spelling, "BLOCK_ROWS", group // 8 + 5)
    counts = _counts()
    rows = [*counts.items(), ("four", 90), ("rareword", 2), (None, 7)]
    found = spelling.variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert sorted(tuple(r) for r in found) == _variants(counts)


def test_words_are_counted_over_all_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED_TOGETHER", 5)
    texts = [None, "", "Ünter den LINDEN-Bäumen, ünter 漢字abc¼x", "a1b a b\x00b ÀÿŠs"] * 20
    found = spelling.count_words(spark.createDataFrame([(t,) for t in texts], "text string"))
    expected = Counter(w for t in texts for w in re.findall("[a-zA-ZÀ-ÿ]+", lower_ascii(t)))
    assert {r.word: r.n for r in found.collect()} == expected


def test_no_words_give_an_empty_result(spark):
    assert spelling.variants(spelling.count_words(spark.createDataFrame([(None,)], "text string"))).collect() == []
