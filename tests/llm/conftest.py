"""Small corpora, made up for the tests: ordinary rows and awkward ones."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

DOCUMENT = "doc_id long, text string, lang string, source string"
# Columns that operators also use or add.
CLASHING = ("carried", "kept", "score", "spans", "base", "id", "unit", "n", "shard", "n_words", "_text", "words", "host", "n_tokens")


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.fixture(scope="session")
def awkward(spark):
    """NULLs in every column, empty and blank texts, one long text, ties and repeated rows, clashing columns."""
    long_text = " ".join(f"word{k % 977} of {k}" for k in range(60_000))
    same = "one two three four five six seven eight nine ten eleven twelve"
    rows = [
        (1, same, "en", "a"), (1, same, "en", "a"), (2, same, None, None), (3, None, "en", "a"), (4, "", "en", None),
        (5, " \n\t ", "de", "b"), (6, long_text, "en", "a"), (None, same, "en", "a"), (None, None, None, None),
        (7, "\x00 é 漢字 😀   \u0085 ﬁ", "fr", "a"), (8, "x" * 30_000, "zz", "a"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENT)
    return docs.withColumns({name: F.lit("other") for name in CLASHING})


@pytest.fixture(scope="session")
def no_rows(awkward):
    return awkward.limit(0)


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


@pytest.fixture(scope="session")
def piece_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names the folder with the vocabularies")
    return os.path.join(folder, "piece_bpe_32k.model")
