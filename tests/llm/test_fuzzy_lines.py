"""Line groups against a comparison of all pairs of lines."""

import random

import numpy as np
import xxhash

from regimeflow.llm import fuzzy_lines as fl


def slow_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_edit_distance():
    draw = random.Random(5)
    for _ in range(300):
        a, b = (bytes(draw.choice(b"abc") for _ in range(draw.randrange(12))) for _ in range(2))
        want, limit = slow_distance(a, b), draw.randrange(12)
        assert fl.edit_distance(a, b, 12) == want, (a, b)
        found = fl.edit_distance(a, b, limit)
        assert found == want if want <= limit else found > limit, (a, b, limit)


def test_first_connected():
    draw = np.random.default_rng(3)
    group = np.unique(np.sort(draw.integers(0, 40, 600)), return_inverse=True)[1]
    sizes = draw.integers(5, 12, 600)
    parity = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 5, (600, 2, 2), np.uint64), axis=2)
    want = list(range(600))
    for x in range(600):
        for y in range(x):
            edits = max(sizes[x], sizes[y]) // 5
            bits = sum(int(a ^ b).bit_count() for a, b in zip(parity[x], parity[y]))
            if group[x] == group[y] and abs(sizes[x] - sizes[y]) <= edits and bits <= 2 * edits:
                low, high = sorted((want[x], want[y]))
                want = [low if r == high else r for r in want]
    every = lambda x, y: np.ones(len(x), bool)
    assert fl.first_connected(group, sizes, parity, 80, every).tolist() == want
    assert 40 < len(set(want)) < 600
    assert len(fl.first_connected(group[:0], sizes[:0], parity[:0], 80, every)) == 0


def brute_force(rows, percent=80):
    lines = []
    for row, (key, text) in enumerate(rows):
        numbers, words = fl.line_words(text.encode() if text is not None else None)
        lines += [(key is None, key, n, row, tuple(w)) for n, w in zip(numbers, words)]
    root = {line[4]: line[4] for line in lines}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if a < b and fl.similar(list(a), list(b), percent):
                root[find(a)] = find(b)
    groups = {}
    for line in lines:
        groups.setdefault(find(line[4]), []).append(line)
    repeated = [sorted(g, key=lambda x: (x[0], x[1] or 0, x[2])) for g in groups.values() if len(g) > 1]
    return sorted(((str(x[1]), x[2], i == 0) for g in repeated for i, x in enumerate(g)))


def edited_lines():
    """Lines made up for the test: long ones that differ in a word or two."""
    draw, rows = random.Random(2), []
    words = [f"w{i}" for i in range(300)]
    bases = [[draw.choice(words) for _ in range(n)] for n in (5, 8, 10, 20, 30, 60, 120, 200)]
    for doc in range(60):
        picked = [list(draw.choice(bases)) for _ in range(4)]
        for line in picked:
            for _ in range(draw.choice([0, 0, 1, 2])):
                line[draw.randrange(len(line))] = draw.choice(words)
        rows.append((doc, "\n".join(" ".join(line) for line in picked) + "\nshort line"))
    return rows


def test_lines_of_many_texts_at_once():
    """Texts made up for the test, with words of every length up to 40 bytes."""
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcxyz019é", k=draw.randint(1, 20)))
    texts = ["".join(word() + draw.choice([" ", " ", " ", "  ", "\n", " \n\n ", "\r\n"]) for _ in range(60)) for _ in range(40)]
    texts = ["", None, "\n \n", *texts, "\n\nlast", "a", None]
    want = [
        (place, number, line.split())
        for place, text in enumerate(texts)
        for number, line in enumerate((text or "").split("\n"))
        if line.split()
    ]
    lines = fl.Lines([text.encode() if text is not None else None for text in texts])
    assert list(zip(lines.text, lines.number, lines.sizes)) == [(place, number, len(words)) for place, number, words in want]
    assert lines.joined() == [" ".join(words).encode() for _, _, words in want]
    assert lines.word_hashes().tolist() == [xxhash.xxh3_64_intdigest(word) for _, _, words in want for word in words]
    assert not len(fl.Lines([None, ""]).word_hashes()) and fl.Lines([]).joined() == []


def test_simhashes_count_every_word():
    """Lines of a few and of very many words, together and alone."""
    draw = np.random.default_rng(3)
    sizes = np.array([1, 7, 300, 255, 256, 2])
    hashes = draw.integers(0, 2**63, sizes.sum(), dtype=np.uint64)
    parts = np.split(hashes, np.cumsum(sizes)[:-1])
    bits = [np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=int) * 2 > len(part) for part in parts]
    want = [np.packbits(b).view(np.int64)[0] for b in bits]
    assert fl.simhashes(hashes, sizes).tolist() == want
    assert [fl.simhashes(part, np.array([len(part)]))[0] for part in parts] == want


def test_lengths_that_may_match_share_a_key():
    sizes = np.arange(1, 400)
    for percent in (80, 90):
        made, place = fl.keys_by_length(np.full(len(sizes), 5), sizes, percent)
        of = [set(made[place == n].tolist()) for n in range(len(sizes))]
        for a, one in enumerate(sizes):
            for b in range(a, len(sizes)):
                if sizes[b] - one <= sizes[b] * (100 - percent) // 100:
                    assert of[a] & of[b]
        assert not of[9] & of[99]


def test_frequent_keys_lose_no_pair(make_docs, monkeypatch):
    """With every shared key taken for a frequent one, the same lines are found."""
    draw = random.Random(5)
    words = [f"w{n}" for n in range(300)]
    lines = [draw.choices(words, k=draw.randint(5, 60)) for _ in range(60)]
    lines += [line[:-1] + ["other"] for line in lines[:30]]
    docs = make_docs([(n, " ".join(line)) for n, line in enumerate(lines)])
    groups = lambda: sorted(tuple(r) for r in fl.repeated_lines(docs, "doc_id").collect())
    want = groups()
    monkeypatch.setattr(fl, "FREQUENT_KEY", 1)
    assert want and groups() == want


def test_all_pairs(make_docs, monkeypatch):
    rows = edited_lines() + [(100, None), (101, ""), (102, "\n\n"), (None, rows_first := "One, two; THREE four five!")]
    rows += [(103, rows_first.lower() + "\r\n" + "x " * 70000), (104, "x " * 70000)]
    want = {(key, line) for key, line, kept in brute_force(rows) if not kept}
    result = lambda: {(str(r.doc_id), r.line) for r in fl.repeated_lines(make_docs(rows), "doc_id").collect() if not r.kept}
    found = result()
    assert found <= want and len(found) >= 0.99 * len(want) and len(want) > 150
    monkeypatch.setattr(fl, "PART_CHARS", 2000)
    monkeypatch.setattr(fl, "RANGE_KEYS", 50)
    monkeypatch.setattr(fl, "TASK_KEYS", 60)
    monkeypatch.setattr(fl, "TASK_TEXTS", 50)
    assert result() == found


def test_similar_pairs_are_found(make_docs):
    """Lines made up for the test: each has one copy with a tenth, or a fifth, of its
    words replaced. The first are all found, of the others, the least similar ones
    that count, nine in ten."""
    draw, rows = random.Random(4), []
    for share in (10, 5):
        for n in (10, 20, 30, 50, 100) * 40:
            line = [f"v{draw.randrange(5000)}" for _ in range(n)]
            copy = list(line)
            for at in draw.sample(range(n), n // share):
                copy[at] = f"new{draw.randrange(10**9)}"
            rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(copy))]
    found = {r.doc_id for r in fl.repeated_lines(make_docs(rows), "doc_id").where("not kept").collect()}
    assert found <= set(range(1, 800, 2))
    assert len([d for d in found if d < 400]) >= 198 and len([d for d in found if d > 400]) >= 180


def test_one_edit_in_short_lines_is_always_found(make_docs):
    """Lines made up for the test, with a word replaced, left out or put in."""
    draw, rows = random.Random(5), []
    for n in (5, 6, 7, 8, 9) * 30:
        line = [f"v{draw.randrange(5000)}" for _ in range(n)]
        at = draw.randrange(n)
        copy = line[:at] + draw.choice([["new"], [], ["new", line[at]] if n < 9 else ["new"]]) + line[at + 1 :]
        rows += [(len(rows), " ".join(line)), (len(rows) + 1, " ".join(copy))]
    found = {r.doc_id for r in fl.repeated_lines(make_docs(rows), "doc_id").where("not kept").collect()}
    assert found == set(range(1, 300, 2))


def test_short_and_unspaced_lines(make_docs):
    """Lines made up for the test."""
    docs = make_docs([(1, "Home\n...\n今天的天气很好我们去公园"), (2, "home!\n...\n今天的天气很好我们去学园\nContact")])
    found = fl.repeated_lines(docs, "doc_id").where("not kept").collect()
    assert sorted((r.doc_id, r.line) for r in found) == [(2, 0), (2, 2)]


def test_removal(make_docs):
    a, b = "a line of six plain words", "another line that has some words"
    docs = make_docs([(1, f"{a}\n{b}"), (2, f"{a}\nshort\n{b}"), (3, b), (4, None), (5, "")])
    removed = fl.repeated_lines(docs, "doc_id").where("not kept")
    left = {r.doc_id: r.text for r in fl.without_lines(docs, "doc_id", removed).collect()}
    assert left == {1: f"{a}\n{b}", 2: "short", 4: None, 5: ""}
    assert fl.repeated_lines(docs.limit(0), "doc_id").count() == 0
