"""Passages on made rows, and against runs of words that plain Python finds."""

import random
import re

from regimeflow.llm import repeated_passages as rp


def plain_words(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text.lower() if text.isascii() else text.translate({c: c + 32 for c in range(65, 91)}))


def repeated_runs(rows, length, distinct):
    """For each text, whether it has a run of ``length`` words that occurs earlier.
    Runs of fewer than ``distinct`` different words do not count."""
    seen, out = set(), {}
    for key, text in sorted(rows):
        words = plain_words(text or "")
        runs = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        out[key] = False
        for run in runs:  # earlier in the same text counts too
            out[key] |= run in seen and len(set(run)) >= distinct
            seen.add(run)
    return out


def test_sample_tables(small_docs):
    rows = [(r.doc_id, r.text) for r in small_docs.collect()]
    found = {r.doc_id for r in rp.repeated_passages(small_docs, "doc_id").collect()}
    long_runs, any_runs = repeated_runs(rows, 51, 26), repeated_runs(rows, 5, 1)
    assert {key for key, has in long_runs.items() if has} <= found and found
    assert all(any_runs[key] for key in found)


def test_passages_in_any_place(make_docs):
    """Texts made up for the test: runs of 51 words and more inside longer sentences,
    at different offsets, and texts that have nothing in common."""
    draw = random.Random(6)
    words = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    rows, want = [], {}
    for n in range(100):
        shared = words(draw.randrange(51, 90))
        for side in (0, 1):
            rows.append((2 * n + side, " ".join(words(draw.randrange(40)) + shared + words(draw.randrange(40)))))
        want[2 * n + 1] = " ".join(shared)
    got = {r.doc_id: r for r in rp.repeated_passages(make_docs(rows), "doc_id").collect()}
    assert set(got) <= set(want) and len(got) >= 99
    for key, r in got.items():
        assert dict(rows)[key][r.start : r.end] in want[key] and r.first_key == key - 1


def test_made_rows(make_docs):
    passage = "First sentence of a shared passage. " + " ".join(f"Word{i} follows." for i in range(30))
    texts = [(5, f"Own start é.\n{passage}\nOwn end."), (2, passage), (None, f"A\n{passage}"), (7, None), (8, ""), (9, passage[:40])]
    got = {r.doc_id: r for r in rp.repeated_passages(make_docs(texts), "doc_id").collect()}
    assert set(got) == {5, None} and got[5].first_key == 2 and got[5].first_start == 0
    cut = texts[0][1][got[5].start : got[5].end]
    assert cut in passage and len(cut) > len(passage) - 20
    within = rp.repeated_passages(make_docs([(1, f"{passage}\n{passage}"), (1, None)]), "doc_id").collect()
    assert [(r.start, r.first_start) for r in within] == [(len(passage) + 1, 0)]
    assert rp.repeated_passages(make_docs(texts).limit(0), "doc_id").count() == 0


def test_short_lines_and_unspaced_scripts(make_docs):
    """Texts made up for the test."""
    chinese = "\n".join(f"第{n}行今天的天气很好我们去公园散步" for n in "一二三四五六七八九十")
    docs = make_docs([(1, f"Subscribe to our letter\n{chinese}"), (2, f"新 own\n{chinese}"), (3, "Own text\nsubscribe to our letter!")])
    assert [(r.doc_id, r.start) for r in rp.repeated_passages(docs, "doc_id").collect()] == [(2, 6)]
    found = {(r.doc_id, r.start, r.end) for r in rp.repeated_passages(docs, "doc_id", 4).collect()}
    assert (3, 9, 32) in found


def test_removal(make_docs):
    passage = "é " + " ".join(f"word{i}" for i in range(40))
    docs = make_docs([(1, passage), (2, f"Before 🙂\n{passage}\nafter"), (3, passage), (4, None), (5, ""), (None, "own")])
    left = rp.without_passages(docs, "doc_id", rp.repeated_passages(docs, "doc_id"))
    assert {r.doc_id: r.text for r in left.collect()} == {1: passage, 2: "Before 🙂\n\nafter", 4: None, 5: "", None: "own"}
