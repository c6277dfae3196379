"""Codes against plain Python over all entries."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from regimeflow.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts=16, entries=64, rounds=2):
    """(vec_id, code, error, label_error) and the digest of the codebooks, one vector at a time."""
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    kept = sorted((r for r in rows if usable(r[1])), key=lambda r: r[0])
    vectors = [[math.floor(256 * x) for x in v] for _, v, _ in kept]
    width = len(vectors[0]) // parts
    cut = lambda v, p: v[p * width : (p + 1) * width]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    books = [[cut(v, p) for v in vectors[:entries]] for p in range(parts)]
    for _ in range(rounds + 1):
        codes = [[min((distance(cut(v, p), e), n) for n, e in enumerate(books[p])) for p in range(parts)] for v in vectors]
        final = books
        books = []
        for p in range(parts):
            groups = {}
            for v, code in zip(vectors, codes, strict=True):
                groups.setdefault(code[p][1], []).append(cut(v, p))
            books.append([[sum(c) // len(groups[n]) for c in zip(*groups[n])] if n in groups else e for n, e in enumerate(final[p])])
    errors, by_label = [sum(d for d, _ in code) for code in codes], {}
    for (_, _, label), error in zip(kept, errors, strict=True):
        by_label[label] = by_label.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(x) for p in final for e in p for x in e).encode()).hexdigest()
    return {(k, "".join(f"{n:02x}" for _, n in c), e, by_label[label], digest) for (k, _, label), c, e in zip(kept, codes, errors, strict=True)}


def test_sample_tables(spark, data_root):
    rows = [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/embeddings.parquet").collect()]
    assert {tuple(r) for r in vc.embedding_codes(spark, f"{data_root}/sf0.001").collect()} == plain(rows)


def test_odd_rows(spark):
    """Vectors made up for the test: few distinct values, so many ties."""
    draw = random.Random(7)
    rows = [(i, [draw.choice([-0.01, 0.0, 0.5, 1.0]) for _ in range(32)], draw.choice([None, 1, 2])) for i in range(150)]
    bad = [None, [], [1.0] * 31 + [None], [math.nan] * 32, [math.inf] * 32, [1.0] * 31]
    given = rows + [(1000 + i, v, 1) for i, v in enumerate(bad)]
    vectors = spark.createDataFrame(given, SCHEMA).withColumn("code", F.lit("own"))
    assert {tuple(r) for r in vc.compress_vectors(vectors, "vec_id", "embedding", "label").collect()} == plain(rows)
    twice = spark.createDataFrame(rows[:10] * 2 + [(None, rows[0][1], None)], SCHEMA)
    got = vc.compress_vectors(twice, "vec_id", "embedding", "label").collect()
    assert len(got) == 21 and all(r.error == 0 for r in got)
    assert vc.compress_vectors(vectors.limit(0), "vec_id", "embedding", "label").count() == 0


def test_tree_finds_the_first_nearest():
    draw = np.random.default_rng(2)
    for spread in (2, 50, 1 << 24):
        for n in (1, 5, 64, 256):
            entries, points = draw.integers(-spread, spread, (n, 4)), draw.integers(-spread, spread, (500, 4))
            found, distance = vc.EntryTree(entries).nearest(points)
            all_distances = vc.squared(points, entries)
            assert (found == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_decoding(spark):
    vectors = spark.createDataFrame([(i, [i / 2] * 16, 0) for i in range(5)], SCHEMA)
    books = vc.fit_codebooks(vectors, "vec_id", "embedding")
    for r in vc.encode_vectors(vectors, "embedding", books, ["embedding"]).collect():
        assert books.decoded(r.code).tolist() == r.embedding
