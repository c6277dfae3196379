"""Remove passages that an earlier text already has.

Lines are cut into units of a few words, at words whose hash is smaller than
those around it. The cuts depend on the words nearby only, so a passage is cut
alike wherever it stands, also in the middle of a sentence. The hashes of the
units are grouped over the whole corpus; the first occurrence of each counts as
the original, and stretches of later ones are reported with their offsets in the
unchanged text.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.llm.common import UNSPACED, WORD_TABLE, over_texts, read_documents, spaced, staged

#: Words on either side that a word at a cut has a smaller hash than. A unit has
#: twice as many words and one, on average.
REACH = 3

#: Shorter stretches are stock phrases, such as notices and footers, and stay.
MIN_WORDS = 25

_WEIGHTS = np.random.default_rng(5).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: As WORD_TABLE, but line breaks stay.
_KEEP_BREAKS = WORD_TABLE[:10] + b"\n" + WORD_TABLE[11:]


def word_places(plain: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and line of every word of a text without punctuation."""
    codes = np.frombuffer(plain, np.uint8)
    solid = np.concatenate([[False], (codes != 0x20) & (codes != 0x0A), [False]])
    begins = solid[1:] & ~solid[:-1]
    if not plain.isascii():
        for character in UNSPACED.finditer(plain):  # a word of its own
            begins[character.start()] = True
            begins[character.end()] = solid[character.end() + 1]
    ends = solid[1:-1] & (~solid[2:] | begins[1:])
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.cumsum(codes == 0x0A)[starts]


def text_units(text: bytes | None) -> tuple:
    """Start, end (exclusive, in characters), number of words and hash of every
    unit; words are compared without case and punctuation, and in scripts without
    spaces each character is one."""
    plain = (text or b"").translate(_KEEP_BREAKS)
    words = spaced(plain).split()
    if not words:
        return [], [], [], []
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    starts, ends, line = word_places(plain)
    least = np.ones(len(words), bool)
    for k in range(1, REACH + 1):
        closer, same_line = hashes[k:] < hashes[:-k], line[k:] == line[:-k]
        least[k:] &= closer | ~same_line
        least[:-k] &= ~closer | ~same_line
    first = np.flatnonzero(np.concatenate([[True], (line[1:] != line[:-1]) | least[:-1]]))
    sizes = np.diff(first, append=len(words))
    place = np.arange(len(words)) - np.repeat(first, sizes)
    units = np.add.reduceat(hashes * _WEIGHTS[np.minimum(place, len(_WEIGHTS) - 1)], first)
    starts, ends = starts[first], ends[first + sizes - 1]
    if not plain.isascii():
        characters = np.concatenate([[0], np.cumsum((np.frombuffer(plain, np.uint8) & 0xC0) != 0x80)])
        starts, ends = characters[starts], characters[ends]
    return starts, ends, sizes, units.view(np.int64)


def repeated_passages(docs: DataFrame, key: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages in which units of ``min_words`` words or more in all occur earlier:
    ``key``, ``start`` and ``end`` in characters of the whole text, ``n_words``,
    and ``first_key`` and ``first_start`` of the original of the first unit. A
    passage ends with whole units, so a few repeated words at its ends may be left.
    With ``min_words`` 1 every repeated line, however short, is reported. A word
    repeated over and over gives no cuts, so such a stretch is found only whole.

    Earlier means a smaller key, then a smaller start; null keys come last and
    rows with the same key count as separate texts. Null and empty texts have
    no passages.
    """
    fields = "start array<int>, end array<int>, n_words array<int>, hash array<long>"
    source = docs.select(F.col(key).alias("key"), "text")
    texts = over_texts(source, ["key"], fields, lambda: text_units).withColumn("row", F.monotonically_increasing_id())
    units = staged(
        texts.select("key", "row", F.posexplode(F.arrays_zip("start", "end", "n_words", "hash")).alias("unit", "u")).select(
            "key", "row", "unit", "u.*"
        ),
        "units",
    )
    rank = F.struct(F.col("key").isNull().alias("no_key"), "key", "row", "start")
    originals = units.groupBy("hash").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    originals = staged(originals, "originals")  # so that the join may split a frequent hash
    later = (F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start"))
    text = Window.partitionBy("row").orderBy("unit")
    # One or two words at the end of a stretch may be repeated by chance: they count
    # if the unit beside them is from the same original.
    beside = lambda shift: F.coalesce(F.col("first.row") == shift("first.row").over(text), F.lit(False))
    return (
        units.join(originals, "hash")
        .where(later)
        .withColumn("stretch", F.col("unit") - F.row_number().over(text))
        .withColumn("firm", (F.col("n_words") > 2) | beside(F.lag) | beside(F.lead))
        .groupBy("row", "stretch")
        .agg(
            F.first("key").alias(key),
            F.coalesce(F.min(F.when(F.col("firm"), F.col("start"))), F.min("start")).alias("start"),
            F.coalesce(F.max(F.when(F.col("firm"), F.col("end"))), F.max("end")).alias("end"),
            F.sum("n_words").alias("n_words"),
            F.min(F.struct("unit", "first")).alias("origin"),
        )
        .where(F.col("n_words") >= min_words)
        .select(
            key,
            "start",
            "end",
            "n_words",
            F.col("origin.first.key").alias("first_key"),
            F.col("origin.first.start").alias("first_start"),
        )
    )


def without_passages(docs: DataFrame, key: str, passages: DataFrame) -> DataFrame:
    """``docs`` without the text of ``passages`` (``key``, ``start``, ``end``).

    Texts that lose every word are left out; those that lose nothing stay as they
    are, null and empty ones too. Keys must be unique; rows with a null key stay.
    """
    spans = passages.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    piece = lambda start, length: F.substring("text", start + 1, length)
    cut = F.aggregate(
        "_spans",
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.concat(done["text"], piece(done["at"], span["start"] - done["at"])).alias("text"), span["end"].alias("at")
        ),
        lambda done: F.concat(done["text"], piece(done["at"], F.length("text"))),
    )
    joined = docs.join(spans, key, "left")
    left = joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut))
    return left.where(F.col("_spans").isNull() | F.col("text").rlike(r"[\p{L}\p{N}]")).select(docs.columns)


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All passages of the documents that an earlier document has."""
    return repeated_passages(read_documents(spark, data_dir), "doc_id")
