"""Hits against a search of every window in every text."""

import re

from regimeflow.llm import decontamination as dc

ITEM = "long_text string, item_id long, text string"


def words_of(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(item)
    out = []
    for key, text in docs:
        words, hit, found = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (w := tuple(words[i : i + size])) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[w]
        out.append((key, len(words), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(words)))
    return sorted(out, key=str)


def result(frame):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in frame.collect()), key=str)


def test_small_rows(spark, make_docs):
    passage = " ".join(f"q{i} the of" for i in range(12))
    items = [(1, passage), (2, "Short, Item é9"), (3, None), (4, ""), (5, passage), (6, "the of the of"), (7, "absent words only")]
    docs = [
        (1, "start " + passage.upper().replace(" ", ", ") + " end"),
        (2, " ".join(passage.split()[5:17])),  # twelve words: one too few
        (3, " ".join(passage.split()[5:18]) + " filler" * 300),
        (4, "a short item é9 b SHORT item é9"),
        (5, None), (6, ""), (1, "start " + passage), (None, "short item é9"),
        (8, "the of the of the of the of"), (9, " ".join([passage] * 400)),
        (10, "q0 the of q1 of the q2 the of q3 the of q4 the of"),
    ]
    frame = spark.createDataFrame([(None, i, t) for i, t in items] + [("null id", None, "the of")], ITEM)
    got = dc.decontaminate(make_docs(docs), frame, ["doc_id"])
    assert result(got) == brute_force(docs, items)
    near = {r.doc_id: r.near_item_ids for r in got.collect()}
    assert near[10] == [1, 5, 6] and near[5] == []


def test_sample_tables(spark, small_docs, data_root):
    items = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet")
    want = brute_force([(r.doc_id, r.text) for r in small_docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert result(dc.decontaminate(small_docs, items, ["doc_id"])) == want


def test_empty_tables(small_docs, spark):
    none = spark.createDataFrame([], ITEM)
    rows = dc.decontaminate(small_docs, none, ["doc_id"]).collect()
    assert len(rows) == small_docs.count() and not any(r.n_hit or r.item_ids or r.contaminated for r in rows)
    assert dc.decontaminate(small_docs.limit(0), none, ["doc_id"]).count() == 0
