"""Quality rules on repeated words and on lines that a host repeats.

Everything here is a column expression or a join. Each text is read once and
becomes a few counts and the hashes of its lines; hosts' line frequencies and
the verdicts are worked out on those.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.common import read_documents, staged

#: Texts with fewer words fail, as do those of which more than this percentage
#: of the words lies in repeated windows.
MIN_WORDS, MAX_REPEAT_PERCENT = 10, 20

#: Words in a window that counts as repeated when it occurs twice in a text.
WINDOW = 5

#: A line in more documents of one host than this is boilerplate.
MAX_DOCUMENTS = 100

#: Texts that lose more than this percentage of their characters are rejected.
MAX_LOST_PERCENT = 70

_SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many of ``words`` lie in windows that occur twice or more."""

    def count(grams: Column) -> Column:
        ordered = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("at"))))
        same = lambda pairs, pair, i: F.coalesce(F.get(pairs, i)["gram"] == pair["gram"], F.lit(False))
        twice = _let(ordered, lambda pairs: F.filter(pairs, lambda p, i: same(pairs, p, i - 1) | same(pairs, p, i + 1)))
        step = lambda done, at: F.struct(
            (done["n"] + at + WINDOW - F.greatest(at, done["end"])).alias("n"), (at + WINDOW).alias("end")
        )
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        covered = F.aggregate(F.array_sort(F.transform(twice, lambda p: p["at"])), start, step, lambda done: done["n"])
        return F.when(F.size(F.array_distinct(grams)) < F.size(grams), covered).otherwise(0)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = _let(
        hashes,
        lambda h: F.transform(
            F.slice(h, F.lit(1), F.greatest(F.size(h) - WINDOW + 1, F.lit(0))),
            lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, WINDOW)]),
        ),
    )
    return _let(grams, count)


def measures(text: Column) -> Column:
    """A struct of word and line counts and of the hashes and lengths of the
    lines with a word."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        worded = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return _let(worded, lambda own: F.struct((F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines")))

    def hashed(lines: Column) -> Column:
        known = F.transform(
            lines, lambda line, i: F.struct(i.alias("line"), F.xxhash64(F.lower(F.trim(line))).alias("hash"), F.length(line).alias("chars"))
        )
        return F.filter(known, lambda one: F.get(lines, one["line"]).rlike(r"[^\x20\x09-\x0D]"))

    lines = F.split(text, "\n")
    return F.struct(
        _let(F.array_remove(F.split(text, _SPACE), ""), of_words).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, of_lines).alias("lines"),
        _let(lines, hashed).alias("hashes"),
    )


def line_frequency_rules(docs: DataFrame, columns: list[str], host: str) -> DataFrame:
    """``columns`` of ``docs`` with counts, rule results and boilerplate lines.

    Words stand between ASCII white space. ``base_failed``: fewer than
    MIN_WORDS words, or too many in repeated windows. ``removed_lines`` are the
    numbers (from 0) of the lines that more than MAX_DOCUMENTS documents of the
    same host have, compared without case and outer spaces. ``kept`` is false
    for texts that fail or would lose most of their characters with those
    lines. Null counts as an empty text; rows without a host share one.
    """
    found = measures(F.coalesce("text", F.lit("")))
    texts = docs.select(*columns, F.col(host).alias("_host"), found.alias("m"))
    texts = staged(texts.withColumn("_text_row", F.monotonically_increasing_id()), "measures")
    each = F.array_distinct(F.transform("m.hashes", lambda line: line["hash"]))
    frequent = texts.select("_host", F.explode(each).alias("hash")).groupBy("_host", "hash").count()
    frequent = frequent.where(F.col("count") > MAX_DOCUMENTS).select(F.col("_host").alias("_own"), "hash")
    lost = (
        texts.select("_text_row", "_host", F.inline("m.hashes"))
        .join(frequent, "hash")
        .where(F.col("_host").eqNullSafe(F.col("_own")))
        .groupBy("_text_row")
        .agg(F.array_sort(F.collect_set("line")).alias("removed_lines"), F.sum("chars").alias("lost"))
    )
    total = F.aggregate("m.hashes", F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    n_words, repeat = F.col("m.words.n_words"), F.col("m.words.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * repeat > MAX_REPEAT_PERCENT * n_words)
    depleted = 100 * F.coalesce("lost", F.lit(0)) > MAX_LOST_PERCENT * total
    return texts.join(lost, "_text_row", "left").select(
        *columns,
        n_words.alias("n_words"),
        "m.words.word_chars",
        "m.n_symbols",
        "m.lines.n_dup_lines",
        repeat.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & ~depleted).alias("kept"),
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, by source."""
    return line_frequency_rules(read_documents(spark, data_dir), ["doc_id"], "source")
