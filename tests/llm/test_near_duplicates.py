"""Components against a comparison of all pairs, and planted copies."""

import random

import pytest
from pyspark.sql import functions as F

from regimeflow.llm import near_duplicates as nd


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").split()
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
        runs = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        sets.append(runs)
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), key), key)
    return sorted((key, len(sets[i]), least[find(i)], key == least[find(i)]) for i, (key, _) in enumerate(rows))


def edited_copies(seed=3):
    """Texts made up for the test: families with up to a fifth of the words changed."""
    draw, rows = random.Random(seed), []
    words = [f"w{i}" for i in range(400)]
    for family in range(12):
        base = [draw.choice(words) for _ in range(draw.choice([3, 20, 150]))]
        for copy in range(12):
            text = [draw.choice(words) if draw.random() < copy / 200 else w for w in base]
            rows.append((family * 100 + copy, " ".join(text).upper() if copy == 5 else "\n".join(text)))
    return rows


def test_all_pairs(make_docs, monkeypatch):
    rows = edited_copies() + [(5000, ""), (5001, ""), (5002, " \n"), (5003, "One two"), (5004, "one  TWO"), (5005, "two one")]
    rows += [(5006, "long " * 30000), (5007, "long " * 29000), (100, rows[100 % len(rows)][1])]
    want = brute_force(rows, 3, 85)
    got = nd.near_duplicates(make_docs(rows), "doc_id", 3, 85)
    assert sorted(map(tuple, got.collect())) == want
    assert 10 < sum(r[3] for r in want) < len(want) - 40
    monkeypatch.setattr(nd, "BLOCK_SHINGLES", 300)  # many blocks for one group
    assert sorted(map(tuple, nd.near_duplicates(make_docs(rows), "doc_id", 3, 85).collect())) == want


def test_sample_tables(small_docs):
    rows = [(r.doc_id, r.text) for r in small_docs.collect()]
    got = nd.near_duplicates(small_docs.withColumn("n_shingles", F.lit("own")), "doc_id", 3, 85)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 3, 85)


def test_nulls_and_empty_table(make_docs):
    docs = make_docs([(None, "a b c d"), (7, "a b c d"), (None, "x y z"), (8, None)])
    got = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs, "doc_id", 3, 85).collect()}
    assert got == {(None, 2, 7, False), (7, 2, 7, True), (None, 1, None, True), (8, 0, 8, True)}
    assert nd.near_duplicates(docs.limit(0), "doc_id").count() == 0


def test_sketches_merge_and_estimate():
    import numpy as np

    draw = np.random.default_rng(1)
    a, b = (np.unique(draw.integers(0, 2**63, 3000, dtype=np.uint64)) for _ in range(2))
    union = np.union1d(a, b)
    assert (np.maximum(nd.sketch(a), nd.sketch(b)) == nd.sketch(union)).all()
    near = np.union1d(a[:2900], b[:50])  # similarity about 0.95
    many, sizes = np.array([nd.sketch(near), nd.sketch(b)]), np.array([len(near), len(b)])
    assert nd.plausible(nd.sketch(a), len(a), many, sizes, 0.6).tolist() == [True, False]


def test_thresholds_that_bands_miss_are_refused(make_docs):
    with pytest.raises(ValueError, match="percent"):
        nd.near_duplicates(make_docs([(1, "a b c")]), "doc_id", percent=60)
