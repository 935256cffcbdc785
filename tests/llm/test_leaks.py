import re
from collections import defaultdict

from tillflow.llm import leaks
from tests.llm.conftest import lower_ascii

_WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _expected(docs, items):
    windows = defaultdict(set)
    for item, text in items:
        words = _WORD.findall(lower_ascii(text))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[k:k + size])].add(str(item))
    out = []
    for doc, text in docs:
        words, hit, found = _WORD.findall(lower_ascii(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= owners
        out.append((doc, len(words), len(hit), sorted(found)))
    return sorted(out)


def test_hits_match_a_full_comparison(spark, documents, data_root):
    items = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet").select("item_id", "text")
    short = [(9_001, "The and the"), (9_002, "of"), (9_003, ""), (9_004, None), (9_005, "É é x")]
    items = items.union(spark.createDataFrame(short, "item_id long, text string"))
    docs = documents.select("doc_id", "text")
    found = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["item_ids"]) for r in leaks.find_leaks(docs, items).collect())
    expected = _expected([tuple(r) for r in docs.collect()], [tuple(r) for r in items.collect()])
    assert found == expected
    clean = {r["doc_id"] for r in leaks.without_leaks(docs, items).collect()}
    assert clean == {doc for doc, _, hit, _ in expected if not hit}


def test_search_runs_no_python(spark, documents, data_root, capsys):
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    leaks.find_leaks(documents.select("doc_id", "text"), items).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
