import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import CLASHING


def test_stages_keep_the_columns_and_take_effect(spark, data_root, piece_file):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out.checkpoint()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.7 * counts[0]
    _, encode = corpus_pipeline.STAGES[-1]
    assert encode(spark, docs, folder).filter("reversible").count() == counts[-1]


def test_stages_leave_the_tables_own_columns_alone(spark, data_root):
    folder = os.path.join(data_root, "odd")
    names = [*CLASHING, "_tokens", "own", "mark", "text_a", "carried"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("n_chars")
    docs = docs.withColumns({n: F.concat(F.lit(f"{n} of "), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for n in names}).checkpoint()
    expected = {tuple(r) for r in docs.drop("text").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        rows = out.drop("text").collect()
        assert out.columns == docs.columns and rows and {tuple(r) for r in rows} <= expected
        assert stage(spark, docs.limit(0), folder).collect() == []
