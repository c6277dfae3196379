"""Ids and decoded texts against the library, text by text."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece

from regimeflow.llm import sentencepiece_codec as codec

ODD = [
    None, "", " ", "   ", "a", " a", "a ", "a  b", "\n", "\t x \n y", "▁", "a▁b ▁ c", "<s> </s> <unk> <0x0A>", "日本 語 😀😀",
    "é    x", "a\x00b", "x" * 3000, "word " * 5000, "  lead", "trail  ", "<s>", "don't   stop!!",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], codec.MODEL_FILE)


def test_same_as_library(make_docs, small_docs, model_path):
    docs = make_docs(list(enumerate(ODD)) + [(3, "a  b"), (None, "no id")]).unionByName(small_docs)
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = codec.encode_texts(docs, model_path, ["doc_id", "text"]).collect()
    assert len(rows) == docs.count()
    for row in rows:
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.ids == want, row.text[:50]
        assert row.decoded == library.decode(want)


def test_digests_and_restarted_table(make_docs, model_path, monkeypatch):
    docs = make_docs([(1, "a b c a b"), (2, None)])
    (one, two) = sorted(codec.encode_texts(docs, model_path, ["doc_id"], digests=True).collect())
    ids = sentencepiece.SentencePieceProcessor(model_file=model_path).encode("a b c a b", add_bos=True, add_eos=True)
    assert (one.n_tokens, one.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
    assert two.n_tokens == 2 and two.decoded_sha256 == hashlib.sha256(b"").hexdigest()

    monkeypatch.setattr(codec, "TABLE_WORDS", 2)
    with open(model_path, "rb") as file:
        encode = codec.word_encoder(file.read())
    assert encode("a b c a b") == encode("a b c a b") == np.array(ids, "<u4").tobytes()


def test_empty_table(make_docs, small_docs, model_path):
    assert codec.encode_texts(small_docs.limit(0), model_path, ["doc_id"]).count() == 0
