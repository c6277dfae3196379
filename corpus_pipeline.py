"""Turn raw documents into token ids, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which
``run`` writes as Parquet and reads again as the next stage's documents. All
but the last return the columns they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm import decontamination, fuzzy_lines, language_mix, near_duplicates, sentencepiece_codec
from regimeflow.llm.common import read_documents, staged

ROW = "row"


def renamed(docs: DataFrame) -> DataFrame:
    """``docs`` with every column but ``text`` under a neutral name, so that none
    has the name of a column that a stage adds."""
    return docs.toDF(*["text" if c == "text" else f"own_{n}" for n, c in enumerate(docs.columns)])


def with_own_names(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what a stage made of ``renamed(docs)``."""
    return found.select([F.col("text" if c == "text" else f"own_{n}").alias(c) for n, c in enumerate(docs.columns)])


def numbered(docs: DataFrame) -> DataFrame:
    """``renamed(docs)`` with a row number that stays the same however often it is read."""
    return staged(renamed(docs).withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out texts without letters, null ones among them, and those of which
    most of the material is in none of the languages that the labelled documents
    are in. Repeated rows are judged alike; between equally likely languages it
    makes no difference which is chosen."""
    rows = renamed(docs)
    found = language_mix.identify(rows, language_mix.train(docs), rows.columns)
    known = (F.col("lang_pred") != language_mix.UNKNOWN) & (F.col("background") <= 0.5)
    return with_own_names(found.where(known), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one occurrence of each repeated line, the first by row; texts left
    empty go, so of repeated rows one stays. Null and empty texts stay as they are."""
    rows = numbered(docs)
    removed = fuzzy_lines.repeated_lines(rows, ROW).where(~F.col("kept"))
    cut = with_own_names(fuzzy_lines.without_lines(rows, ROW, removed), docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates, the first by row, and
    so one of repeated rows. Null and empty texts are like no other and stay."""
    rows = numbered(docs)
    copies = near_duplicates.near_duplicates(rows, ROW).where(~F.col("kept")).select(ROW)
    return with_own_names(rows.join(copies, ROW, "left_anti"), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leaves out documents of which benchmark passages make up a twentieth or more
    (just that much counts). Null and empty texts stay; repeated rows go or stay
    together. Texts are told apart by their digests, so no numbered copy is written."""
    rows = renamed(docs).withColumn(ROW, F.sha2(F.col("text").cast("string"), 256))
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    bad = decontamination.decontaminate(rows, items, [ROW]).where("contaminated").select(ROW)
    return with_own_names(rows.join(bad.distinct(), ROW, "left_anti"), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, ``ids``, and the text that they decode to,
    ``decoded``, in place of the text; if the documents have columns of these
    names, the new ones end in an underscore. Null texts count as empty, repeated
    rows are all kept."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], sentencepiece_codec.MODEL_FILE)
    own = {f"own_{n}": c for n, c in enumerate(docs.columns) if c != "text"}
    free = lambda name: free(f"{name}_") if name in own.values() else name
    coded = sentencepiece_codec.encode_texts(renamed(docs), model, list(own))
    return coded.toDF(*own.values(), free("ids"), free("decoded"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
