import random

import pytest

from tillflow.llm.pieces import PieceCodec, round_trip


@pytest.fixture(scope="module")
def codec(piece_file):
    with open(piece_file, "rb") as fh:
        return PieceCodec(fh.read())


def test_ids_match_the_library(codec, documents):
    random.seed(1)
    parts = [" ", "  ", "\n", "\t", "\r\n", "\x00", "▁", "a", "the", "é", "漢", "😀", "​", " ", "<s>", "<0x0A>", "ing", "2024", "ﬁ"]
    texts = ["".join(random.choices(parts, k=random.randint(0, 30))) for _ in range(3_000)]
    texts += [r["text"] for r in documents.select("text").limit(200).collect()] + ["x" * 5_000, "ab" * 3_000]
    ids = codec.encode(texts)
    assert ids == codec.library.encode(texts)
    assert codec.decode(ids) == codec.library.decode(ids)


def test_words_encoded_together_match_the_heap(codec):
    random.seed(3)
    words = ["▁" * random.randint(0, 3) + "".join(random.choices("aeinrst漢😀é0", k=random.randint(1, 20))) for _ in range(2_000)]
    assert codec.encode_words(words) == [codec.encode_word(w) for w in words]


def test_memory_may_be_emptied(codec, monkeypatch):
    monkeypatch.setattr("tillflow.llm.pieces.REMEMBERED_WORDS", 10)
    texts = [f"word{k} and another{k}" for k in range(50)]
    assert [codec.encode([t])[0] for t in texts] == codec.library.encode(texts)


def test_documents_survive_the_round_trip(documents, piece_file):
    docs = documents.select("doc_id", "text").limit(100)
    decoded = {r["doc_id"]: r["decoded"] for r in round_trip(docs, piece_file, keep_texts=True).collect()}
    assert decoded == {r["doc_id"]: r["text"] for r in docs.collect()}
