"""Phrases against a plain search; runs against all substrings."""

import random
import re

from regimeflow.llm import license_scan as ls


def phrases(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for p, label in ls.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), sorted({label for _, label in found})


def test_phrases(make_docs, small_docs):
    texts = [None, "", "MIT-License, the Apache License and mit license", "CC BY cc by CC", "gnu general gnu general public license public license", "mit " * 9000]
    texts += ["licensed under the apache license version 2", "under the gnu general public", "é mit license"]
    docs = make_docs(list(enumerate(texts)) + [(None, "cc by")]).unionByName(small_docs)
    rows = ls.scan_licenses(docs, ["text"]).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == phrases(r.text), (r.text or "")[:60]
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1


def test_templates(make_docs):
    mit = ls.TEMPLATES["mit-text"]
    words = mit.split()
    texts = [(1, "x\n" + mit.upper()), (2, " ".join(words[: len(words) // 2])), (3, " ".join(words[:40] + ["changed"] + words[41:])), (4, "no notice")]
    got = {r.doc_id: r for r in ls.scan_licenses(make_docs(texts), ["doc_id"]).collect()}
    assert got[1].labels == got[3].labels == ["mit-text"] and got[2].labels == got[4].labels == []
    assert got[1].score == 1 and 0.4 < got[2].score < 0.6 and got[1].spans[0].first_word == 1


def test_runs():
    draw = random.Random(4)
    for _ in range(60):
        lists = [[draw.randrange(1, 4) for _ in range(draw.randrange(1, 9))] for _ in range(3)]
        text = [draw.randrange(1, 5) for _ in range(30)]
        known = {tuple(x[i:j]) for x in lists for i in range(len(x)) for j in range(i + 1, len(x) + 1)}
        longest = [max((k for k in range(1, e + 1) if tuple(text[e - k : e]) in known), default=0) for e in range(1, 31)]
        assert [size for _, size in ls.SuffixAutomaton(lists).runs(text)] == longest


def test_phrase_and_template_of_one_word():
    found = ls.LicenseScanner({"unlicense": "Unlicense"}, {"WTFPL": "wtfpl"}).scan(b"under the Unlicense, or maybe WTFPL terms")
    assert found[1:6] == (1, 2, 2, ["Unlicense"], ["Unlicense", "WTFPL"])
