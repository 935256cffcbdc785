from pyspark.sql import functions as F

from tillflow.llm import toxicity


def test_folding_undoes_disguises():
    assert toxicity.fold("1D10T, mоrоn ｌoser sc​um").split() == ["idiot", "moron", "loser", "scum"]


def test_exceptions_outweigh_the_entry_they_hold():
    lexicon = toxicity.Lexicon({" trash ": 5.0, " trash can ": 0.0, " idio": 4.0, " idiom ": 0.0})
    assert lexicon.measure("The trash can is full")[:2] == (0.0, 0)
    assert lexicon.measure("trash, idiotic idiom")[:2] == (9.0, 2)


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    lexicon = toxicity.learn(docs.join(toxicity.fit_rows(labels.filter(~held_out)), "doc_id"))
    scored = toxicity.score(docs.join(labels.filter(held_out), "doc_id"), lexicon)
    n = {(r["toxic"], r["predicted"]): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    hit, missed, wrong = n[1, 1], n.get((1, 0), 0), n.get((0, 1), 0)
    assert hit / (hit + missed) >= 0.85
    assert hit / (hit + wrong) >= 0.95
