"""Identify the languages of a text as a mixture.

Texts become counts of hashed byte 4-grams. Labelled texts give each
language's gram probabilities. For a new text, expectation-maximisation finds
the proportions in which the languages, and a flat background for material
that is in none of them, produced its grams; the languages reported are the
set with the best likelihood after a penalty for each member.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.common import over_texts, read_documents

BINS = 1 << 16
UNKNOWN = "und"

#: Expected number of labelled texts per language that a model is fitted on.
SAMPLE_TEXTS = 5_000

EM_ROUNDS = 25


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed 4-grams of the bytes of a text, ASCII letters in lower
    case, and how often each occurs. A text is padded with one space on
    either side."""
    codes = np.frombuffer(b" " + text.lower() + b"  ", np.uint8).astype(np.uint32)
    grams = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    return np.unique((grams * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint16), return_counts=True)


@dataclass
class LanguageModel:
    languages: list[str]
    log_p: np.ndarray  # bins x (languages, background)

    def mixture(self, text: bytes) -> tuple[np.ndarray, list[int]]:
        """Proportions of the languages and the background in ``text``, and the
        selected members, largest first."""
        grams, counts = gram_counts(text)
        log_p = self.log_p[grams]
        top = log_p.max(axis=1, keepdims=True)
        p, n = np.exp(log_p - top), counts.sum()
        base = float(counts @ top[:, 0])
        penalty = 0.5 * np.log(n) + 2.0

        def fit(members: np.ndarray) -> tuple[np.ndarray, float]:
            q, share = p[:, members], np.full(len(members), 1 / len(members))
            for _ in range(EM_ROUNDS if len(members) > 1 else 0):
                mixed = q @ share
                new = share * (counts / mixed @ q) / n
                done = np.abs(new - share).max() < 1e-3
                share = new
                if done:
                    break
            return share, base + float(counts @ np.log(np.maximum(q @ share, 1e-300)))

        everyone = np.arange(p.shape[1])
        share, ceiling = fit(everyone)
        order = np.argsort(-share, kind="stable")
        best, best_value = None, -np.inf
        for size in range(1, len(order) + 1):
            # No set can beat the full mixture's likelihood, so larger sets
            # are tried only while they could still pay for their members.
            if best is not None and ceiling - penalty * size <= best_value:
                break
            part, likelihood = fit(order[:size])
            if likelihood - penalty * size > best_value:
                best, best_value = (order[:size], part), likelihood - penalty * size
        out = np.zeros(p.shape[1])
        out[best[0]] = best[1]
        return out, [int(i) for i in best[0][np.argsort(-best[1], kind="stable")]]


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit gram probabilities on ``text`` and non-null ``lang``.

    At most about ``sample_texts`` texts of each language are read, chosen by a
    hash of the text, so the model's cost does not grow with the corpus. Gram
    counts are added up on the executors; the driver gets one row per language
    and bin that occurs.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BINS, 1)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_texts / n))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def start():
        def measure(text: bytes) -> tuple:
            grams, counts = gram_counts(text)
            return grams.astype(np.int32), counts.astype(np.int64)

        return measure

    rows = (
        over_texts(labelled.where(chosen), ["lang"], "gram array<int>, n array<long>", start)
        .select("lang", F.inline(F.arrays_zip("gram", "n")))
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BINS, len(languages)))
    for k, lang in enumerate(languages):
        part = rows[rows["lang"] == lang]
        counts[part["gram"], k] = part["n"]
    log_p = np.log((counts + 0.02) / (counts.sum(axis=0) + 0.02 * BINS))
    background = np.full((BINS, 1), -np.log(BINS))
    return LanguageModel(languages, np.hstack([log_p, background]))


def identify(docs: DataFrame, model: LanguageModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with the language mixture of each whole text:

    ``lang_pred``: the selected language with the largest share, ``score``: its
    share (0 to 1), ``languages``: all selected ones, largest first, and
    ``background``: the share that is in none of them. A text that is null, has
    no letter, or meets a model without languages is ``und`` with score 0.
    """

    def start():
        names, unknown = model.languages, (UNKNOWN, 0.0, [], 1.0)

        def measure(text: bytes | None) -> tuple:
            if not text or not names or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
                return unknown
            share, members = model.mixture(text)
            if not share[:-1].any():  # only background was selected: name the least unlikely language
                grams, counts = gram_counts(text)
                return names[int(np.argmax(counts @ model.log_p[grams, :-1]))], 0.0, [], 1.0
            first = int(np.argmax(share[:-1]))
            chosen = [names[i] for i in members if i < len(names)]
            return names[first], float(min(1.0, share[first])), chosen, float(min(1.0, share[-1]))

        return measure

    fields = "lang_pred string, score double, languages array<string>, background double"
    return over_texts(docs, columns, fields, start)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out
    third of the documents (chosen by a checksum of their ids)."""
    docs = read_documents(spark, data_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    return identify(docs, train(docs.where(~F.col("held_out"))), ["doc_id", "held_out"])
