"""Examples against plain string slicing, and exact round trips."""

import hashlib
import random

from regimeflow.llm import fill_in_middle as fim

TEXTS = ["", "a", "plain text " * 50, "naïve café — 今天的天气很好 🙂🙂 end", "é" * 300, "🙂", "a<P>b", "<<S", "<S<M<P", "x\n\0y", "今" * 70000]


def by_slicing(key, text):
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    spm = h[3] % 100 < 20
    return len(text), "spm" if spm else "psm", a, b - a, suffix + prefix + middle if spm else prefix + suffix + middle


def test_examples(make_docs):
    """Texts made up for the test."""
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(200)]
    got = fim.fill_in_middle(make_docs(rows), ["doc_id"], "doc_id").collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {key: by_slicing(key, text) for key, text in rows}
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert fim.restored(r.output.encode(), r.form).decode() == dict(rows)[r.doc_id]


def test_character_index():
    draw = random.Random(1)
    for _ in range(200):
        text = "".join(draw.choice("ab é今🙂") for _ in range(draw.randrange(30)))
        index, raw = fim.CharacterIndex(text.encode()), text.encode()
        assert index.length == len(text)
        for character in range(len(text) + 1):
            byte = len(text[:character].encode())
            assert index.to_bytes(character) == byte and index.to_characters(byte) == character
        for byte in range(len(raw)):
            assert index.to_characters(byte) == len(raw[: byte + 1].decode(errors="ignore")) - (
                0 if len(raw[: byte + 1].decode(errors="ignore").encode()) < byte + 1 else 1
            )


def test_odd_rows(spark, data_root, make_docs):
    docs = make_docs([(None, "some text"), (None, "some text"), (1, None), (1, "é"), (1, "é")])
    got = fim.fill_in_middle(docs, ["doc_id", "text"], "doc_id").collect()
    assert len(got) == 5 and len({tuple(r) for r in got}) == 3
    assert [tuple(r)[2:] for r in got if r.text is None] == [(0, "plain", None, None, "")]
    assert fim.fill_in_middle(docs.limit(0), ["doc_id"], "doc_id").count() == 0


def test_digests(spark, data_root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in fim.document_fill_in_middle(spark, f"{data_root}/sf0.001").collect():
        want = by_slicing(r.doc_id, texts.pop(r.doc_id))
        assert tuple(r)[1:6] == (*want[:4], digest(want[4]))
        assert r.restored_sha256 == digest(fim.restored(want[4].encode(), r.form).decode())
    assert not texts
