"""Fingerprints against exact similarities, and groups against all pairs."""

import hashlib
import random

from regimeflow.llm import text_fingerprints as tf


def words_of(text):
    return text.lower().replace(".", " ").split()


def exact(one, other):
    a, b = (set(zip(*(w[i:] for i in range(5)))) or {tuple(w)} for w in (words_of(one), words_of(other)))
    return len(a & b) / len(a | b)


def made_texts(seed=3):
    """Texts made up for the test: families whose members have a few words changed."""
    draw, rows = random.Random(seed), []
    words = [f"word{i}" for i in range(2000)]
    for family in range(15):
        base = [draw.choice(words) for _ in range(draw.choice([4, 30, 300]))]
        for copy in range(10):
            text = " ".join(draw.choice(words) if draw.random() < copy / 300 else w for w in base)
            rows.append((family * 1000 + copy * 7, text + "." * (copy == 3)))
    return rows


def test_next_and_edited_text(make_docs, monkeypatch):
    monkeypatch.setattr(tf, "CUT_ROWS", 9)  # many stretches
    rows = made_texts() + [(-5, "é今 🙂 x" * 20), (90000, ""), (90001, None), (90002, "ab"), (90003, "one two three four five six seven")]
    got = {r.doc_id: r for r in tf.text_fingerprints(make_docs(rows, 5), "doc_id").collect()}
    assert len(got) == len(rows)
    ordered = sorted((key, text or "") for key, text in rows)
    for (key, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1], strict=True):
        n, r = len(text), got[key]
        edited = text[: n - n // 4] + after[: n // 4]
        assert (r.n_chars, r.edited_sha256) == (n, hashlib.sha256(edited.encode()).hexdigest())
        assert r.print == tf.fingerprint(text.encode()) and r.edited_print == tf.fingerprint(edited.encode())
        if words_of(text) and words_of(after):
            assert abs(r.near_edited - exact(text, edited)) < 0.2 and abs(r.near_next - exact(text, after)) < 0.2
        else:
            assert r.near_next == float(words_of(text) == words_of(after))


def test_groups(make_docs, monkeypatch):
    rows = made_texts() + [(70000, ""), (70001, None), (70002, "..."), (70003, "x y z"), (70004, "X. y z")]
    docs, root = make_docs(rows), {key: key for key, _ in rows}
    for i, (one, a) in enumerate(rows):
        for other, b in rows[:i]:
            if words_of(a or "") and words_of(b or "") and exact(a, b) >= 0.8:
                low, high = sorted((root[one], root[other]))
                root = {k: low if r == high else r for k, r in root.items()}
    prints = tf.text_fingerprints(docs, "doc_id")
    assert {r.doc_id: r.group_id for r in tf.similar_texts(docs, prints, "doc_id").collect()} == root
    assert 30 < len(set(root.values())) < len(rows)
    monkeypatch.setattr(tf, "PART_SHINGLES", 300)  # many parts and tasks
    assert {r.doc_id: r.group_id for r in tf.similar_texts(docs, prints, "doc_id").collect()} == root


def test_odd_rows(make_docs):
    text = "a text of more than five words"
    docs = make_docs([(None, text), (None, None), (1, text), (1, text), (2, text * 9000), (3, "")])
    prints = tf.text_fingerprints(docs, "doc_id")
    got = tf.similar_texts(docs, prints, "doc_id").collect()
    assert sorted((str(r.doc_id), r.n_chars, str(r.group_id)) for r in got) == [
        ("1", 30, "1"), ("1", 30, "1"), ("2", 270000, "2"), ("3", 0, "3"), ("None", 0, "None"), ("None", 30, "None"),
    ]
    assert all(r.near_edited is None for r in got if r.doc_id is None)
    for few in (docs.limit(0), make_docs([(5, text)])):
        assert tf.similar_texts(few, tf.text_fingerprints(few, "doc_id"), "doc_id").count() == few.count()


def test_likeness():
    a, b = (f"{name} ".encode() * 3 + b"same words all along the line" for name in ("one", "two"))
    assert tf.likeness(tf.fingerprint(a), tf.fingerprint(a)) == 1 and tf.likeness(tf.fingerprint(b""), tf.fingerprint(b" ")) == 1
    assert tf.likeness(tf.fingerprint(a), b"") == 0 < tf.likeness(tf.fingerprint(a), tf.fingerprint(b)) < 1


def test_a_shared_band_alone_proposes_nothing(spark):
    """Made-up fingerprints: 0 and 1 are alike, 2 shares one band with them."""
    one = bytes(range(128))
    rows = [(0, bytearray(one)), (1, bytearray(one[:100] + bytes(28))), (2, bytearray(one[:4] + bytes(reversed(range(100, 224)))))]
    nodes = spark.createDataFrame(rows, "node long, print binary")
    assert {tuple(r) for r in tf._candidates(nodes).collect()} == {(0, 1)}
