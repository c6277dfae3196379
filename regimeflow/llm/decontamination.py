"""Find benchmark passages in a corpus with a positional inverted index.

A benchmark item's windows (13 consecutive words) are looked up by their
rarest word. The index stores that word's postings in the corpus: text,
position, and the words around it. Shifting a posting by the word's offset in
a window gives the place where the window would have to stand, and the stored
neighbours show whether it does, exactly or with its words in other places.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.llm.common import (
    WORD_TABLE,
    may_contain,
    membership_bits,
    over_texts,
    read_documents,
    staged,
)

WINDOW_WORDS = 13

#: A text is contaminated if matches cover at least one word in this many.
COVER = 20

#: Distinct words that a task remembers or counts before it starts anew.
TASK_WORDS = 1_000_000


class _Wanted(dict):
    """Whether a word may be in a membership filter, remembered by word."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def __missing__(self, word: bytes) -> bool:
        if len(self) >= TASK_WORDS:
            self.clear()
        self[word] = found = may_contain(self.bits, xxhash.xxh64_intdigest(word, 42))
        return found


def item_windows(items: DataFrame) -> DataFrame:
    """``item_id`` and ``words`` of every window; an item of fewer words than a
    window, but not none, is one window."""

    def start():
        return lambda text: ([w.decode("utf-8", "replace") for w in (text or b"").translate(WORD_TABLE).split()],)

    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - WINDOW_WORDS + 1, F.lit(1)))
    return (
        over_texts(items, ["item_id"], "all array<string>", start)
        .where(F.size("all") > 0)
        .select("item_id", "all", F.explode(starts).alias("first"))
        .select("item_id", F.slice("all", F.col("first"), F.lit(WINDOW_WORDS)).alias("words"))
    )


def count_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and ``n``, its occurrences in all texts, for the terms that occur."""
    bits = membership_bits(terms, F.xxhash64("term"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            wanted = _Wanted(bits)
            found = {w.decode("utf-8", "replace"): n for w, n in counts.items() if wanted[w]}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["term", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update((text.as_py() or b"").translate(WORD_TABLE).split())
                if len(counts) >= TASK_WORDS:
                    yield counted()
        yield counted()

    found = docs.select(F.col("text").cast("string").cast("binary")).mapInArrow(run, "term string, n long")
    return found.join(terms, "term").groupBy("term").agg(F.sum("n").alias("n"))


def rarest_terms(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct window with its rarest ``term`` and that term's ``offset``;
    a window with a word that the corpus lacks cannot occur and is left out."""
    return (
        windows.select("words")
        .distinct()
        .select("words", F.posexplode("words").alias("offset", "term"))
        .join(counts, "term")
        .groupBy("words")
        .agg(F.min(F.struct("n", "term", "offset")).alias("rarest"), F.count("*").alias("present"))
        .where(F.col("present") == F.size("words"))
        .select("words", "rarest.term", "rarest.offset")
    )


def index_texts(docs: DataFrame, columns: list[str], terms: DataFrame) -> DataFrame:
    """The positional index, one row per text: ``columns``, ``n_words`` and
    ``postings`` of ``terms``: term, position (from 0), the words from
    ``before`` words ahead of it to as many after it as a window can reach."""
    bits = membership_bits(terms, F.xxhash64("term"))
    reach = WINDOW_WORDS - 1

    def start():
        wanted = _Wanted(bits)

        def measure(text: bytes | None) -> tuple:
            words = (text or b"").translate(WORD_TABLE).split()
            places = np.flatnonzero(np.fromiter(map(wanted.__getitem__, words), bool, len(words))).tolist()
            return len(words), [
                {
                    "term": words[p].decode("utf-8", "replace"),
                    "position": p,
                    "before": min(p, reach),
                    "context": b" ".join(words[max(0, p - reach) : p + reach + 1]).decode("utf-8", "replace"),
                }
                for p in places
            ]

        return measure

    postings = "postings array<struct<term: string, position: int, before: int, context: string>>"
    return over_texts(docs, columns, f"n_words long, {postings}", start)


def decontaminate(docs: DataFrame, items: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with the benchmark passages found in each text.

    Words are runs of ASCII letters and digits and of any characters beyond
    ASCII, A-Z in lower case. ``n_hit`` counts the words of a text that lie in
    an occurrence of an item's window, ``item_ids`` lists the items with such
    windows, ``near_item_ids`` those of which all words of a window stand close
    around its rarest word without matching exactly. ``contaminated`` means
    that hits cover a twentieth of the text or more. Null and empty texts have
    no words and no hits; items without words or with a null id match nothing.
    """
    windows = staged(item_windows(items.where("item_id is not null")), "windows")
    terms = windows.select(F.explode("words").alias("term")).distinct()
    anchors = staged(rarest_terms(windows, count_terms(docs, terms)), "anchors")
    index = index_texts(docs, columns, anchors.select("term").distinct())
    index = staged(index.withColumn("_text_row", F.monotonically_increasing_id()), "index")

    context = F.split("context", " ")
    here = F.slice("near", F.col("before") - F.col("offset") + 1, F.size("words"))
    exact = (F.col("before") >= F.col("offset")) & F.when(F.col("before") >= F.col("offset"), here == F.col("words"))
    found = (
        index.select("_text_row", F.inline("postings"))
        .join(anchors, "term")
        .withColumn("near", context)
        .withColumn("exact", F.coalesce(exact, F.lit(False)))
        .where(F.col("exact") | (F.size(F.array_except("words", "near")) == 0))
        .select("_text_row", "exact", "words", (F.col("position") - F.col("offset")).alias("start"))
    )
    found = staged(found, "matches")
    named = found.select("_text_row", "exact", "words").distinct().join(windows.distinct(), "words")
    named = named.groupBy("_text_row").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
        F.collect_set("item_id").alias("any_ids"),
    )
    earlier = Window.partitionBy("_text_row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered = (
        found.where("exact")
        .select("_text_row", "start", (F.col("start") + F.size("words")).alias("end"))
        .distinct()
        .withColumn("done", F.coalesce(F.max("end").over(earlier), F.lit(0)))
        .groupBy("_text_row")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "done"))).alias("n_hit"))
    )
    none = F.array().cast(items.select(F.array("item_id")).schema[0].dataType)
    hits = F.coalesce("n_hit", F.lit(0))
    return (
        index.drop("postings")
        .join(named, "_text_row", "left")
        .join(covered, "_text_row", "left")
        .select(
            *columns,
            "n_words",
            hits.alias("n_hit"),
            F.coalesce("item_ids", none).alias("item_ids"),
            F.coalesce(F.array_sort(F.array_except("any_ids", "item_ids")), none).alias("near_item_ids"),
            ((hits > 0) & (COVER * hits >= F.col("n_words"))).alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words in every document, with a digest of the items found."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontaminate(read_documents(spark, data_dir), items, ["doc_id"])
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        "contaminated",
        "near_item_ids",
    )
