"""Compress vectors to one byte for each of their parts.

Vectors are rounded to integers and cut into parts; each part is replaced by the
number of the nearest entry in its position's codebook. The codebooks are fitted
in rounds over all vectors: tasks add up their parts by entry, Spark adds up the
tasks. A tree over the entries finds the nearest one. Each node keeps how far the
entries of its subtrees are from its split points, so a subtree is skipped if
that range shows all of it to be farther away than the best entry so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regimeflow.llm.common import staged

PARTS, ENTRIES, ROUNDS = 16, 64, 2

#: Integer steps in 1, and the size from which a component counts as unusable: up
#: to 4,096 components below it, all squared distances fit 64 bits.
SCALE, TOO_LARGE = 256, 65_536.0

#: Split points of a node, and the entries that need no node of their own.
SPLITS, LEAF = 8, 4


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all integer points (rows) to all entries (columns)."""
    out = np.zeros((len(points), len(entries)), np.int64)
    for one, other in zip(points.T, entries.T, strict=True):
        out += (one[:, None] - other) ** 2
    return out


class EntryTree:
    """Nearest entry of a codebook, the first one on ties."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None):
        self.entries = entries
        members = np.arange(len(entries)) if members is None else members
        self.own, self.children = members, []
        if len(members) <= LEAF:
            return
        # Split points far from each other; every other entry goes to the closest.
        chosen, far = [0], squared(entries[members], entries[members[:1]])[:, 0]
        while len(chosen) < min(SPLITS, len(members)):
            chosen.append(int(np.argmax(np.where(np.isin(np.arange(len(members)), chosen), -1, far))))
            far = np.minimum(far, squared(entries[members], entries[members[chosen[-1:]]])[:, 0])
        self.own, rest = np.sort(members[chosen]), np.delete(members, chosen)
        distances = np.sqrt(squared(entries[rest], entries[self.own]))
        closest = distances.argmin(axis=1)
        for child in np.unique(closest):
            inside = distances[closest == child]
            self.children.append((inside.min(axis=0), inside.max(axis=0), EntryTree(entries, rest[closest == child])))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry and its squared distance for each point."""
        best, least = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        self._search(points, np.arange(len(points)), best, least)
        return best, least

    def _search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, least: np.ndarray) -> None:
        found = squared(points[rows], self.entries[self.own])
        place = found.argmin(axis=1)  # the first of equals, and own numbers ascend
        entry, distance = self.own[place], found[np.arange(len(rows)), place]
        better = (distance < least[rows]) | ((distance == least[rows]) & (entry < best[rows]))
        best[rows[better]], least[rows[better]] = entry[better], distance[better]
        if not self.children:
            return
        split = np.sqrt(found)
        for low, high, child in self.children:
            # Roots are rounded, so a subtree has to be farther by more than that;
            # one that may hold an entry just as near is searched.
            reach = np.sqrt(least[rows])[:, None]
            slack = 1e-9 * (1 + split + high)
            open_ = ((split - reach <= high + slack) & (split + reach >= low - slack)).all(axis=1)
            if open_.any():
                child._search(points, rows[open_], best, least)


@dataclass
class Codebooks:
    """Integer entries by part, entry and position within the part."""

    entries: np.ndarray

    def __post_init__(self):
        self._trees = [EntryTree(book) for book in self.entries]

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers (vectors x parts) and squared distances added up over the parts."""
        parts = vectors.reshape(len(vectors), len(self.entries), -1)
        found = [tree.nearest(parts[:, n]) for n, tree in enumerate(self._trees)]
        return np.stack([best for best, _ in found], axis=1), sum(least for _, least in found)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def decoded(self, code: str) -> np.ndarray:
        """The vector that a code stands for."""
        numbers = np.frombuffer(bytes.fromhex(code), np.uint8)
        return self.entries[np.arange(len(numbers)), numbers].ravel() / SCALE


def usable(vector: Column, parts: int) -> Column:
    """Whether a vector has components, all of them present, finite and below
    TOO_LARGE in size, in a number that can be cut into equal parts."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < TOO_LARGE))
    return F.coalesce((F.size(vector) > 0) & (F.size(vector) % parts == 0) & fine, F.lit(False))


def integers(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of integers, rounded down."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(len(column), -1)


def fit_codebooks(
    vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> Codebooks | None:
    """Codebooks that start as the parts of the vectors with the smallest keys and
    move to the mean of their parts, rounded down, in each round.

    Only unusable vectors and those of another length than the first are left
    out. None if no vector is left. The driver gets one number for each component
    of an entry, whatever the number of vectors.
    """
    if not 0 < entries <= 256:
        raise ValueError("entries must be from 1 to 256: a code has one byte for each part")
    kept = vectors.where(usable(F.col(vector), parts)).select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    first = kept.orderBy(F.col("key").asc_nulls_last(), "vector").select("vector").first()
    if first is None:
        return None
    kept = kept.where(F.size("vector") == len(first[0]))
    seeds = kept.orderBy(F.col("key").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = integers(seeds["vector"].combine_chunks())
    books = Codebooks(np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2)))
    for _ in range(rounds):
        books = _moved(kept.select("vector"), books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """The codebooks with every entry in use at the mean of its parts."""
    parts, entries, width = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            values = integers(batch.column(0))
            cell = books.assign(values)[0] + np.arange(parts) * entries
            np.add.at(totals, cell.ravel(), values.reshape(-1, width))
            counts += np.bincount(cell.ravel(), minlength=len(counts))
        used = np.flatnonzero(counts)
        place = (used[:, None] * width + np.arange(width)).ravel()
        n = np.repeat(counts[used], width)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[used].ravel()), pa.array(n)], ["place", "total", "n"])

    sums = vectors.mapInArrow(add, "place long, total long, n long").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    table = sums.toArrow()
    moved = books.entries.copy().ravel()
    moved[table["place"].to_numpy()] = table["total"].to_numpy() // table["n"].to_numpy()
    return Codebooks(moved.reshape(books.entries.shape))


def encode_vectors(vectors: DataFrame, vector: str, books: Codebooks, columns: list[str]) -> DataFrame:
    """``columns`` of ``vectors`` with ``code`` (two hex digits for each part) and
    ``error``, the squared distance, in SCALE-ths, of a vector to what its code
    stands for. Unusable vectors and those of another length have no row;
    repeated rows are coded alike. ``columns`` must not have the new names."""
    parts, _, width = books.entries.shape
    fits = usable(F.col(vector), parts) & (F.size(vector) == parts * width)
    source = vectors.where(fits).select(*columns, F.col(vector).alias("_vector"))
    made = StructType.fromDDL("code string, error long")
    names = [*columns, *to_arrow_schema(made).names]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, errors = books.assign(integers(batch.column(len(columns))))
            codes = [row.tobytes().hex() for row in numbers.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(codes, pa.string()), pa.array(errors, pa.int64())], names)

    return source.mapInArrow(encode, StructType(source.schema.fields[:-1] + made.fields))


def compress_vectors(vectors: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """``key``, ``code``, ``error``, ``label_error`` (added up over the rows with
    the same label, nulls together) and ``codebooks_sha256`` for every usable
    vector. Without any, the result is empty."""
    source = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    books = fit_codebooks(source, "key", "vector")
    if books is None:
        source, books = source.limit(0), Codebooks(np.zeros((PARTS, 1, 1), np.int64))
    coded = staged(encode_vectors(source, "vector", books, ["key", "label"]), "codes")
    totals = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    totals = staged(totals, "label_errors")  # so that the join may split a frequent label
    return coded.join(totals, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding", "label")
