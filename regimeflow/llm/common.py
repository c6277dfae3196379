"""What several text operators share: staged tables, passes over whole texts,
fixed-size membership filters and connected components."""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regimeflow.session import run_dir

#: Maps A-Z to lower case and every other ASCII character that is not a letter
#: or digit to a space, so that ``translate().split()`` yields the words of a
#: UTF-8 text; bytes of characters beyond ASCII stay as they are.
WORD_TABLE = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)

#: One character, in UTF-8, of a script written without spaces: Thai, Lao, Burmese,
#: Khmer, Chinese and Japanese.
UNSPACED = re.compile(
    rb"(?:[\xe3-\xe9][\x80-\xbf]|\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|\xf0[\xa0-\xb3][\x80-\xbf])[\x80-\xbf]"
)

#: The bytes that such a character may start with.
_UNSPACED_START = re.compile(rb"[\xe0\xe1\xe3-\xe9\xf0]")

#: Bits of a membership filter: at least so many for each value, from 128 KB to 128 MB.
VALUE_BITS, LEAST_BITS, MOST_BITS = 16, 1 << 20, 1 << 30
_BUCKET_BITS = 32768

#: Spark's setting to remove the shuffle files of a query when it ends.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Spark's setting for the bytes that pass to or from Python at once, and its value here.
#: Spark's own, 64 MB, has each task hold several copies of thousands of long texts.
BATCH_BYTES, TEXT_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20

#: Folders that ``staged`` has written in this thread.
_made = threading.local()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def spaced(text: bytes) -> bytes:
    """``text`` with each character of a script without spaces as a word of its own."""
    return text if text.isascii() or not _UNSPACED_START.search(text) else UNSPACED.sub(rb" \g<0> ", text)


def pass_small_batches(spark: SparkSession) -> None:
    """Have texts pass to Python in batches of TEXT_BATCH_BYTES, unless the session has
    a size of its own. It stays set, since Spark reads it when a result is computed."""
    if BATCH_BYTES not in spark.conf.getAll:
        spark.conf.set(BATCH_BYTES, str(TEXT_BATCH_BYTES))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that later
    steps neither repeat its work nor depend on executors that may be lost. The
    shuffle files behind it are of no more use and go when it is written."""
    spark = df.sparkSession
    path = f"{run_dir(spark, 'llm')}/{name}"
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    _made.paths = [*getattr(_made, "paths", []), path]
    return spark.read.schema(df.schema).parquet(path)


def staged_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns, staged; tables that it staged on the way are removed,
    so that nothing else may read them."""
    outer = getattr(_made, "paths", [])
    _made.paths = []
    try:
        result = staged(make(), name)
        *passing, own = _made.paths
    finally:
        _made.paths = outer
    _made.paths = [*outer, own]
    for path in passing:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def over_texts(
    df: DataFrame,
    columns: list[str],
    fields: str,
    start: Callable[[], Callable],
    text: str = "text",
    key: str | None = None,
) -> DataFrame:
    """``columns`` of ``df`` beside what a Python function makes of each whole text.

    ``start`` runs once in each task and returns the function, which gets one
    text as UTF-8 bytes (or None), and the row's ``key`` if one is named, and
    returns a tuple for ``fields`` (a DDL string). Rows pass in Arrow batches;
    one text is worked on at a time.
    """
    pass_small_batches(df.sparkSession)
    given = [F.col(text).cast("string").cast("binary").alias("_text"), *([F.col(key).alias("_key")] if key else [])]
    source = df.select(*columns, *given)
    made = StructType.fromDDL(fields)
    arrow = to_arrow_schema(made)
    width = len(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = start()
        for batch in batches:
            rows = [measure(*(v.as_py() for v in values)) for values in zip(*batch.columns[width:], strict=True)]
            cells = list(zip(*rows, strict=True)) or [()] * len(arrow)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], *(pa.array(cell, f.type) for cell, f in zip(cells, arrow, strict=True))],
                names=[*batch.schema.names[:width], *arrow.names],
            )

    return source.mapInArrow(run, StructType(source.schema.fields[:width] + made.fields))


def membership_bits(values: DataFrame, value: Column) -> np.ndarray:
    """A filter of 64-bit ``value``s: bit ``v mod (number of bits)`` is set.

    It is built on the executors, grows with the number of values and never
    exceeds 128 MB, so it can go to every task. It may let other values pass, the
    more of them the fuller it is, but misses none: an exact join has to follow.
    """
    wanted = max(LEAST_BITS, min(MOST_BITS, VALUE_BITS * values.count()))
    size = 1 << (wanted - 1).bit_length()
    position = F.pmod(value, F.lit(size))
    rows = (
        values.where(value.isNotNull())
        .select(position.alias("p"))
        .groupBy(F.expr(f"p div {_BUCKET_BITS}").alias("bucket"))
        .agg(F.expr(f"bitmap_construct_agg(p % {_BUCKET_BITS})").alias("bits"))
    )
    out = np.zeros(size // 8, np.uint8)
    for row in rows.toLocalIterator():
        start = row["bucket"] * _BUCKET_BITS // 8
        out[start : start + _BUCKET_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def may_contain(bits: np.ndarray, value: int) -> bool:
    p = value % (8 * len(bits))
    return bool(bits[p >> 3] >> (p & 7) & 1)


def which_may(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """``may_contain`` for many 64-bit values."""
    p = values.view(np.uint64) % np.uint64(8 * len(bits))
    return (bits[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def signed(value: int) -> int:
    """A 64-bit hash as Spark's long."""
    return value - (1 << 64) if value >= 1 << 63 else value


def block_pairs(members: DataFrame, node: str, blocks: str) -> DataFrame:
    """``members`` of groups that are cut into a number of ``blocks`` each, once
    for every two blocks (``low``, ``high``) that a member's block is one of.

    Grouped by these too, every two members of a group meet in some task, and
    no task gets more than two blocks.
    """
    block = F.pmod(F.xxhash64(node), F.col(blocks))
    others = F.filter(F.sequence(F.lit(0), F.col(blocks) - 1), lambda b: (b != block) | (F.col(blocks) == 1))
    other = members.withColumn("other", F.explode(others))
    return other.withColumn("low", F.least(block, "other")).withColumn("high", F.greatest(block, "other")).drop("other")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected ``edges`` (a, b: long);
    ``root`` is the smallest node of its component.

    Alternates two steps until nothing changes: each node hands its smallest
    neighbour first to its larger neighbours, then to its smaller ones. The
    number of rounds grows with the logarithm of the longest path, and a hub's
    edges are joined, not gathered. Null ends and self-loops are ignored.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = staged(pairs, "edges"), None
    while True:
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = staged(smaller.union(least.select("a", F.col("low").alias("b"))).distinct(), "edges")
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )
