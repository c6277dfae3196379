"""Counts against plain Python, and host limits on made rows."""

import re
from collections import Counter

from regimeflow.llm import line_frequency as lf

SPACE = r"[^\x20\x09-\x0D]+"


def counts(text):
    text = text or ""
    words = re.findall(SPACE, text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def check(docs):
    rows = docs.collect()
    got = lf.line_frequency_rules(docs, ["doc_id", "text"], "source").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counts(r.text)
        assert not (r.base_failed and r.kept)
    return got


def test_sample_tables(small_docs):
    assert sum(r.kept for r in check(small_docs)) > 0.6 * small_docs.count()


def test_odd_texts(make_docs):
    texts = [None, "", " \n\t\x0b", "a b c d e a b c d e f", "x " * 30000, "é# 😀 $$\r\n a\xa0b \n a\xa0b \n", "q w e r t " * 3 + "y", "a\n\nb\na\n a"]
    check(make_docs(list(enumerate(texts)) + [(None, "a b c d e"), (0, None)]))
    assert lf.line_frequency_rules(make_docs([(1, "a")]).limit(0), ["doc_id"], "source").count() == 0


def test_lines_above_the_limit(make_docs, monkeypatch):
    monkeypatch.setattr(lf, "MAX_DOCUMENTS", 3)
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    stock = "this line stands in many documents of one host and nowhere else"
    rows = [(i, f"{own(i)}\n{stock if i % 2 else ' ' + stock.upper()}\n{stock}", None, "a") for i in range(4)]
    rows += [(10, stock, None, "a"), (11, f"{own(11)}\n{stock}", None, "b"), (12, stock, None, None)]
    got = {r.doc_id: (r.removed_lines, r.kept) for r in lf.line_frequency_rules(make_docs(rows), ["doc_id"], "source").collect()}
    assert got[10] == ([0], False) and got[11] == ([], True) and got[12] == ([], True)
    assert all(got[i][0] == [1, 2] for i in range(4))
