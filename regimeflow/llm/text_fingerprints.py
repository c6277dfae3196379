"""Fingerprint texts, so that likeness can be told without the texts.

A text's shingles go through a family of universal hash functions; the smallest
value under each function is kept, one byte of it, and the share of equal bytes
estimates the Jaccard similarity of two texts. Texts that share a run of bytes and
have alike fingerprints are proposed; their full shingle sets are then compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regimeflow.llm.common import (
    WORD_TABLE,
    block_pairs,
    connected_components,
    may_contain,
    membership_bits,
    over_texts,
    read_documents,
    spaced,
    staged,
)
from regimeflow.llm.fuzzy_lines import first_connected, group_numbers

SHINGLE_WORDS, PERCENT = 5, 80

#: 16 bands of 4 functions miss a pair with similarity 0.8 twice in 10,000.
BANDS, BAND_BYTES = 16, 4
FUNCTIONS = 128

#: Equal bytes in the fingerprints of proposed texts. With similarity 0.8 there are 102 of
#: 128 on average and fewer than this once in a million; unrelated texts have hardly any.
LEAST_EQUAL = 80

#: Fingerprints that one task compares on average, and the most of one band in one part.
TASK_PRINTS, PART_PRINTS = 50_000, 20_000

#: Rows between two cuts of the key's range, and the most cuts (numbers that pass through the driver).
CUT_ROWS, MOST_CUTS = 5_000, 50_000

#: Shingles in one part of a group; two parts are compared in one task.
PART_SHINGLES = 2_000_000

_draw = np.random.default_rng(13)
_FACTORS = _draw.integers(0, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _draw.integers(0, 2**63, FUNCTIONS, dtype=np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: bytes) -> np.ndarray:
    """Distinct hashes of all runs of five words, ASCII letters in lower case and
    without ASCII punctuation; in scripts without spaces each character is a
    word. Fewer words are one run."""
    words = spaced(text.translate(WORD_TABLE)).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(words))
    runs = np.zeros(len(words) - size + 1 if words else 0, np.uint64)
    for k in range(size):
        runs = (runs ^ hashes[k : k + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def fingerprint(text: bytes) -> bytes:
    """One byte for each hash function; none for a text without words."""
    found = shingles(text)
    if not len(found):
        return b""
    low = np.full(FUNCTIONS, np.iinfo(np.uint64).max)
    for at in range(0, len(found), 512):
        low = np.minimum(low, (found[at : at + 512, None] * _FACTORS + _OFFSETS).min(axis=0))
    # The low bits of the smallest values are not spread evenly, so they are mixed.
    return ((low * _MIX) >> np.uint64(56)).astype(np.uint8).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """Estimated similarity, 0 to 1, of the texts of two fingerprints: the share
    of equal bytes, less those that are equal by chance. Two texts without words
    are alike, one without and one with words are not."""
    if not one or not other:
        return float(one == other)
    equal = np.count_nonzero(np.frombuffer(one, np.uint8) == np.frombuffer(other, np.uint8)) / FUNCTIONS
    return float(max(0.0, (equal - 1 / 256) / (1 - 1 / 256)))


def character_start(text: bytes, number: int) -> int:
    """Byte at which the character of this number starts, or the text's length."""
    if text.isascii():
        return min(number, len(text))
    starts = np.flatnonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)
    return int(starts[number]) if number < len(starts) else len(text)


def edited_copy(text: bytes, following: bytes) -> tuple[int, bytes]:
    """Characters of ``text``, and the text with its last quarter replaced by as
    many characters from the start of the ``following`` one."""
    length = len(text) if text.isascii() else int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
    tail = length // 4
    return length, text[: character_start(text, length - tail)] + following[: character_start(following, tail)]


def in_order(docs: DataFrame, key: str) -> DataFrame:
    """``key``, ``text``, ``stretch`` and ``role`` so that every text meets the next one by key.

    The key's range is cut into stretches; one partition holds whole stretches,
    sorted. After each stretch comes the first text of the next one (``role`` 1),
    after the last one the first of all. Rows without a key have no place in the
    order (``role`` 2).
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keys = rows.select("key").where("key is not null")
    cuts = min(keys.count() // CUT_ROWS + 1, MOST_CUTS)
    inner = keys.approxQuantile("key", [n / (cuts + 1) for n in range(1, cuts + 1)], 0.1 / (cuts + 1))
    splits = [-float("inf"), *sorted(set(inner or [0.0])), float("inf")]
    stretches = Bucketizer(splits=splits, inputCol="key", outputCol="own", handleInvalid="keep")
    firsts = sorted(tuple(r) for r in stretches.transform(keys).groupBy("own").agg(F.min("key")).collect())
    before = [(firsts[n - 1][0], first) for n, (_, first) in enumerate(firsts)]
    again = docs.sparkSession.createDataFrame(before, "before double, key long")
    place = lambda stretch, role: F.struct(stretch.cast("double").alias("stretch"), F.lit(role).alias("role"))
    places = (
        F.when(F.col("key").isNull(), F.array(place(F.pmod(F.xxhash64("text"), F.lit(len(splits))), 2)))
        .when(F.col("before").isNull(), F.array(place(F.col("own"), 0)))
        .otherwise(F.array(place(F.col("own"), 0), place(F.col("before"), 1)))
    )
    placed = stretches.transform(rows).join(F.broadcast(again), "key", "left").select("key", "text", F.inline(places))
    return placed.repartition("stretch").sortWithinPartitions("stretch", "role", "key", "text")


def text_fingerprints(docs: DataFrame, key: str) -> DataFrame:
    """The fingerprint of every text, and how much of it survives an edit:
    ``key``, ``n_chars``, ``print``, ``edited_print``, ``near_edited``,
    ``near_next`` and ``edited_sha256``.

    The edited text has its last quarter replaced by the start of the next text
    by ``key`` (a whole number; after the last comes the first, and rows with the
    same key follow each other by text). ``near_edited`` and ``near_next`` tell
    how alike the fingerprints of a text and its edited copy, or the next text,
    are. Null texts count as empty. Rows with a null key have no next text, so
    what depends on it is null.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # the text that still needs the one after it
        for batch in batches:
            out = []
            for row_key, text, stretch, role in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text.encode()
                own = fingerprint(text)
                if role == 2:
                    out.append((None, edited_copy(text, b"")[0], own, None, None, None, None))
                    continue
                if before and before[0] == stretch:
                    length, edited = edited_copy(before[2], text)
                    changed = fingerprint(edited)
                    near = likeness(before[3], changed), likeness(before[3], own)
                    out.append((before[1], length, before[3], changed, *near, hashlib.sha256(edited).hexdigest()))
                before = (stretch, row_key, text, own) if role == 0 else None
            cells = zip(*out, strict=True) if out else [()] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(cells, arrow, strict=True)], arrow.names)

    fields = "n_chars long, print binary, edited_print binary, near_edited double, near_next double, edited_sha256 string"
    schema = StructType.fromDDL(f"key long, {fields}")
    arrow = to_arrow_schema(schema)
    return in_order(docs, key).mapInArrow(measure, schema).withColumnRenamed("key", key)


def _candidates(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect all ``nodes`` which share a band and have alike
    fingerprints. A band alone would do so for unrelated texts too, and the more
    texts there are, the more of them would end up in one group."""
    bands = [F.xxhash64(F.lit(n), F.substring("print", 1 + n * BAND_BYTES, BAND_BYTES)) for n in range(BANDS)]
    banded = nodes.select("node", F.explode(F.array(*bands)).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members")).where("n > 1")
    # Copies share most bands; of those with the same members one is enough.
    shared = staged(shared.groupBy("n", "members").agg(F.min("band").alias("band")).drop("members"), "bands")
    tasks = (shared.agg(F.sum("n")).first()[0] or 0) // TASK_PRINTS + 1
    parts = shared.select("band", F.ceil(F.col("n") / PART_PRINTS).alias("parts"))
    members = banded.join(parts, "band").join(nodes.select("node", "print"), "node")
    placed = block_pairs(members, "node", "parts").drop("parts").withColumn("task", F.pmod(F.xxhash64("band"), F.lit(tasks)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("band", "ascending"), ("node", "ascending")])
        node = table["node"].to_numpy()
        prints = np.frombuffer(b"".join(table["print"].to_pylist()), np.uint8).reshape(-1, FUNCTIONS)
        alike = lambda x, y: np.count_nonzero(prints[x] == prints[y], axis=1) >= LEAST_EQUAL
        group = group_numbers([table["band"].to_numpy()])
        same = np.ones(len(node), np.int64)
        root = first_connected(group, same, np.zeros((len(node), 1), np.uint64), PERCENT, alike)
        joined = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": node[root[joined]], "b": node[joined]})

    return placed.groupBy("task", "low", "high").applyInArrow(compare, "a long, b long")


def similar_texts(docs: DataFrame, prints: DataFrame, key: str) -> DataFrame:
    """``prints`` (``key`` and ``print`` of the rows of ``docs``) with ``group_id``.

    Texts belong together if their sets of shingles have a Jaccard similarity of
    80 percent or more, directly or through others; ``group_id`` is the smallest
    key of the group. Alike fingerprints that share a band propose texts, the sets
    decide. Texts with equal fingerprints are not compared: below that similarity
    one pair in 10**12 has them. Texts without words and rows with a null key are
    on their own, with their key as ``group_id``.
    """
    nodes = prints.where((F.length("print") > 0) & F.col(key).isNotNull()).groupBy("print").agg(F.min(key).alias("key"))
    nodes = staged(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")
    groups = staged(connected_components(_candidates(nodes)).join(nodes.select("node", "key"), "node"), "groups")
    roots = staged(connected_components(_verified(docs, groups, key)), "roots")
    placed = nodes.join(roots, "node", "left").select("print", "key", F.coalesce("root", "node").alias("root"))
    lowest = staged(placed.groupBy("root").agg(F.min("key").alias("group_id")), "lowest")
    found = staged(placed.join(lowest, "root").select("print", "group_id"), "found")  # so that a join may split a frequent one
    joined = prints.join(found, "print", "left")
    return joined.withColumn("group_id", F.when(F.col(key).isNotNull(), F.coalesce("group_id", key)))


def _verified(docs: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Links (a, b) that connect the similar texts of each group of candidates.

    Small groups share a task; a large one is cut into parts, and every two of
    them meet in a task.
    """
    bits = membership_bits(groups, F.xxhash64("key"))
    wanted = lambda text, number: (shingles(text or b"").astype(np.uint32).tobytes() if may_contain(bits, number) else None,)
    rows = docs.select(F.col(key).alias("key"), "text", F.xxhash64(key).alias("number"))
    sets = over_texts(rows, ["key"], "shingles binary", lambda: wanted, key="number").where("shingles is not null")
    members = staged(groups.join(sets, "key").dropDuplicates(["node"]).drop("key"), "sets")
    sizes = staged(members.groupBy("root").agg(F.sum(F.length("shingles") / 4).alias("size")), "sizes")
    tasks = F.broadcast(sizes.agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("tasks")))
    sizes = sizes.select("root", F.ceil(F.col("size") / PART_SHINGLES).alias("parts")).crossJoin(tasks)
    paired = block_pairs(members.join(sizes, "root"), "node", "parts")
    paired = paired.withColumn("task", F.pmod(F.xxhash64("root"), "tasks")).drop("parts", "tasks")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("root", "ascending"), ("node", "ascending")])
        root, node = table["root"].to_numpy(), table["node"].to_numpy()
        sets = [np.frombuffer(s.as_py(), np.uint32) for s in table["shingles"]]
        cuts = [0, *(np.flatnonzero(np.diff(root)) + 1).tolist(), len(root)]
        links = [(node[a + x], node[a + y]) for a, b in zip(cuts, cuts[1:]) for x, y in spanning_links(sets[a:b])]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return paired.groupBy("task", "low", "high").applyInArrow(compare, "a long, b long")


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that connect all sets with the least similarity, directly or through
    others. Each set reached is compared with those not reached yet, so n copies
    of a text take about n comparisons."""
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    links, waiting = [], np.ones(len(sets), bool)
    while waiting.any():
        reached = [int(waiting.argmax())]
        waiting[reached] = False
        while reached and waiting.any():
            x = reached.pop()
            present = np.zeros(int(numbers.max()) + 1, np.int64)
            present[numbers[starts[x] : starts[x] + sizes[x]]] = 1
            shared = np.add.reduceat(present[numbers], starts)
            found = np.flatnonzero(waiting & (100 * shared >= PERCENT * (sizes + sizes[x] - shared)))
            waiting[found] = False
            links += [(x, y) for y in found.tolist()]
            reached += found.tolist()
    return links


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and the group of
    similar documents that each is in."""
    docs = read_documents(spark, data_dir)
    prints = staged(text_fingerprints(docs, "doc_id"), "prints")
    hexadecimal = lambda c: F.lower(F.hex(c))
    return similar_texts(docs, prints, "doc_id").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        hexadecimal("print").alias("fingerprint"),
        hexadecimal("edited_print").alias("edited_fingerprint"),
        "near_edited",
        "near_next",
        "group_id",
    )
