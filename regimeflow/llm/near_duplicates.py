"""Group near-duplicate texts by the overlap of their word shingles.

Each distinct shingle set gets a sketch: per register, the smallest of its
elements' exponentially distributed hashes, stored as a truncated position on
an exponential scale. Sketches of unions are the registers' maxima, and equal
registers are the more likely the more two sets overlap. Bands of registers
propose groups; within a group, a likelihood test on the registers skips
hopeless pairs and the full shingle sets decide the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.common import (
    block_pairs,
    connected_components,
    may_contain,
    membership_bits,
    over_texts,
    read_documents,
    staged,
    staged_alone,
)

#: 25 bands of 5 registers miss a pair with similarity 0.85 once in two million.
BANDS, BAND_REGISTERS = 25, 5
REGISTERS = BANDS * BAND_REGISTERS

#: Of pairs with just this similarity the bands miss one in a hundred, below it more.
LEAST_PERCENT = 70

#: The register scale: base, rate of the exponential hashes, largest value.
BASE, RATE, LIMIT = 1.001, 20.0, (1 << 16) - 2

#: The likelihood test keeps pairs down to this much below the threshold, over
#: seven standard errors of an estimate from 125 registers.
SLACK = 0.25

#: Shingles in one block of a group; two blocks are compared in one task.
BLOCK_SHINGLES = 1_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_draw = np.random.default_rng(20)
_MASKS = _draw.integers(0, 2**63, REGISTERS, dtype=np.uint64)
_FACTORS = _draw.integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``size`` words of a text,
    A-Z in lower case, words between ASCII white space. A text with fewer words
    is one run; without words the set is empty."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k : k + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set: floor(1 - log_BASE(x)) of the smallest
    exponential hash x, truncated to 0..LIMIT + 1."""
    low = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        low = np.minimum(low, ((shingles[at : at + 1024, None] ^ _MASKS) * _FACTORS).min(axis=0))
    smallest = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LIMIT + 1).astype(np.uint16)


def plausible(one: np.ndarray, n_one: int, many: np.ndarray, n_many: np.ndarray, similarity: float) -> np.ndarray:
    """Which of ``many`` sketches have a maximum-likelihood similarity with
    ``one`` of at least ``similarity``, given the sets' sizes.

    A register is larger in the first sketch, larger in the second, or equal,
    with probabilities that depend on the similarity and the sizes only. The
    log-likelihood is concave, so its slope at ``similarity`` tells on which
    side the maximum lies.
    """
    if similarity <= 0:
        return np.ones(len(many), bool)
    above, below = (one > many).sum(axis=1), (one < many).sum(axis=1)
    u = n_one / (n_one + n_many)
    v = 1 - u
    c = (BASE - 1) / BASE
    x, y = u - v * similarity, v - u * similarity
    possible = (x > 0) & (y > 0)
    x, y = np.where(possible, x, 0.1), np.where(possible, y, 0.1)
    p, q = -np.log1p(-c * x) / np.log(BASE), -np.log1p(-c * y) / np.log(BASE)
    dp, dq = c / ((1 - c * x) * np.log(BASE)), c / ((1 - c * y) * np.log(BASE))
    equal = REGISTERS - above - below
    slope = -v * above * dp / p - u * below * dq / q + equal * (v * dp + u * dq) / np.maximum(1 - p - q, 1e-9)
    return possible & (slope >= 0)


def spanning_links(
    nodes: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], percent: int
) -> list[tuple[int, int]]:
    """Links that connect all texts whose sets overlap by ``percent`` or more.

    A search from text to text compares each one only with those not reached
    yet, so a tight group of n texts takes about n comparisons; pairs are never
    listed, and no pair that could join two groups is left out.
    """
    sizes = np.array([len(s) for s in sets])
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(numbers, np.cumsum(sizes)[:-1])
    present = np.zeros(int(numbers.max()) + 1, bool)
    links, waiting = [], np.arange(len(sets))
    while len(waiting):
        first, waiting = int(waiting[0]), waiting[1:]
        reached = [first]
        while reached and len(waiting):
            x = reached.pop()
            hopeful = waiting[plausible(sketches[x], sizes[x], sketches[waiting], sizes[waiting], percent / 100 - SLACK)]
            present[parts[x]] = True
            shared = np.array([np.count_nonzero(present[parts[y]]) for y in hopeful], np.int64)
            present[parts[x]] = False
            found = hopeful[100 * shared >= percent * (sizes[x] + sizes[hopeful] - shared)] if len(hopeful) else hopeful
            links += [(int(nodes[first]), int(nodes[y])) for y in found]
            reached += found.tolist()
            waiting = np.setdiff1d(waiting, found, assume_unique=True)
    return links


def near_duplicates(docs: DataFrame, key: str, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are linked if their shingle sets have 100 * intersection >= percent *
    union; ``component_id`` is the smallest key reachable over links, and
    ``kept`` marks the rows that carry it. Null and empty texts have no
    shingles and no links. A null key never becomes a component's id unless all
    its keys are null (then ``kept`` is true). Repeated rows are copies of each
    other like any other rows. ``percent`` under LEAST_PERCENT is refused.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100: less similar texts would often be missed")

    def start():
        def measure(text: bytes | None) -> tuple:
            shingles = shingle_set(text, shingle_words)
            if not len(shingles):
                return 0, None, None, None
            registers = sketch(shingles)
            bands = [
                xxhash.xxh3_64_intdigest(registers[b : b + BAND_REGISTERS].tobytes(), b) >> 1
                for b in range(0, REGISTERS, BAND_REGISTERS)
            ]
            return len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), registers.tobytes(), bands

        return measure

    fields = "n_shingles long, fingerprint binary, sketch binary, bands array<long>"
    source = docs.select(F.col(key).alias("key"), "text")
    texts = over_texts(source, ["key"], fields, start).withColumn("row", F.monotonically_increasing_id())
    texts = staged(texts, "sketches")

    # One node for each distinct set; copies follow it without being compared.
    firsts = texts.where("n_shingles > 0").groupBy("fingerprint").agg(F.min("row").alias("node"))
    firsts = staged(firsts, "nodes")
    nodes = texts.select("row", "key", "n_shingles", "sketch", "bands").join(
        firsts.withColumnRenamed("node", "row"), "row"
    )
    banded = nodes.select(F.col("row").alias("node"), F.posexplode("bands").alias("band", "value"))
    hubs = banded.groupBy("band", "value").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = banded.join(hubs, ["band", "value"]).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    spark = docs.sparkSession
    groups = staged_alone(spark, lambda: connected_components(shared), "groups")
    links = lambda: _verified_links(source, nodes, groups, shingle_words, percent)
    roots = staged_alone(spark, lambda: connected_components(links()), "roots")

    placed = (
        texts.select("row", "key", "n_shingles", "fingerprint")
        .join(firsts, "fingerprint", "left")
        .join(roots, "node", "left")
        .select("key", "n_shingles", F.coalesce("root", "node", "row").alias("root"))
    )
    lowest = placed.groupBy("root").agg(F.min("key").alias("component_id"))
    lowest = staged(lowest, "lowest")  # so that the join may split a large group
    return placed.join(lowest, "root").select(
        F.col("key").alias(key), "n_shingles", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept")
    )


def _verified_links(
    source: DataFrame, nodes: DataFrame, groups: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Links (a, b) between nodes of the same group, confirmed on full sets.

    The sets are made again from the texts, for members of groups only. Large
    groups are cut into blocks by the number of shingles, and every two blocks
    meet in one task.
    """
    sizes = groups.join(nodes.select(F.col("row").alias("node"), "n_shingles"), "node")
    sizes = sizes.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    members = groups.join(sizes, "root").join(nodes.select(F.col("row").alias("node"), "key", "sketch"), "node")
    members = staged(members, "members")
    bits = membership_bits(members, F.xxhash64("sketch"))

    def start():
        def measure(text: bytes | None) -> tuple:
            shingles = shingle_set(text, shingle_words)
            if not len(shingles):
                return None, None
            registers = sketch(shingles).tobytes()
            return (registers, shingles.tobytes()) if may_contain(bits, xxhash.xxh64_intdigest(registers, 42)) else (None, None)

        return measure

    sets = over_texts(source, ["key"], "sketch binary, shingles binary", start).where("sketch is not null")
    joined = members.join(sets.withColumnRenamed("key", "own"), "sketch").where(F.col("key").eqNullSafe(F.col("own")))
    ready = staged(joined.dropDuplicates(["node"]).select("node", "root", "blocks", "sketch", "shingles"), "sets")
    paired = block_pairs(ready, "node", "blocks").select("root", "low", "high", "node", "sketch", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        found = spanning_links(
            table["node"].to_numpy(),
            np.array([np.frombuffer(s.as_py(), np.uint16) for s in table["sketch"]]),
            [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]],
            percent,
        )
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return paired.groupBy("root", "low", "high").applyInArrow(compare, "a long, b long")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: three-word shingles, 85 percent."""
    return near_duplicates(read_documents(spark, data_dir), "doc_id", shingle_words=3, percent=85)
