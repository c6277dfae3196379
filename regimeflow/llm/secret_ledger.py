"""Find credentials in versioned files, reading each content only once.

Every version is addressed by the hash of its content. A ledger says which
contents have been scanned under which version of the rules; a run scans the
rest and joins the findings back to every path with that content. Matching and
positions are column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.llm.common import read_documents, staged


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters.
    Texts without a match of ``hint`` have none and are not searched further."""

    kind: str
    pattern: str
    hint: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""(?i:passw|secret|token|api_?key)[a-zA-Z]*["']?\x20*[:=]""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{16}", 20),
    Rule("hex", r"[0-9a-f]+", r"[0-9a-f]{24}", 24),
)
RULES = (
    *BASE_RULES,
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", r"gh[pousr]_[A-Za-z0-9]{36}", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]{10}", 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", r"eyJ[A-Za-z0-9_-]+\.eyJ", 40),
    Rule("private-key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)

#: Raise this with every change of RULES: contents are then scanned again.
RULES_VERSION = 1


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Where a rule matches, from left to right without overlaps, in characters
    (``end`` exclusive).

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    lengths = lambda texts: F.transform(texts, lambda x: F.length(x))
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        lengths(F.split(text, rule.pattern, -1)).alias("gap"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("part"),
    )
    span = lambda start, end: F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    none = F.array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        found = F.when(match["part"] >= rule.least, F.array(span(start, end))).otherwise(none)
        return F.struct(end.alias("at"), F.concat(done["spans"], found).alias("spans"))

    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.hint), found).otherwise(none)


def scan_new(docs: DataFrame, ledger: DataFrame | None, rules: tuple[Rule, ...] = RULES, version: int = RULES_VERSION) -> DataFrame:
    """New ledger rows: ``blob`` (SHA-256 of the text), ``rules_version`` and
    ``spans``, for every distinct text that the ledger does not have under this
    version of the rules. Append them to the ledger."""
    blobs = docs.select(F.sha2("_text", 256).alias("blob"), "_text")
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == version).select("blob"), "blob", "left_anti")
    spans = F.concat(*[rule_spans(F.col("_text"), rule, rank) for rank, rule in enumerate(rules)])
    return blobs.dropDuplicates(["blob"]).select("blob", F.lit(version).alias("rules_version"), F.array_sort(spans).alias("spans"))


def find_secrets(docs: DataFrame, columns: list[str], ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``columns`` of every row of ``docs`` with its ``blob`` and ``spans``
    (start, rank of the rule, end, kind; by start, then rule), and the new
    ledger rows that the scan made. Null counts as an empty text. Rows with the
    same text share one scan; each keeps its own row in the result."""
    docs = docs.select(*columns, F.coalesce("text", F.lit("")).alias("_text"))
    new = staged(scan_new(docs, ledger), "ledger")
    known = new if ledger is None else new.unionByName(ledger.where(F.col("rules_version") == RULES_VERSION))
    paths = docs.select(*columns, F.sha2("_text", 256).alias("blob"))
    return paths.join(known.select("blob", "spans"), "blob").select(*columns, "blob", "spans"), new


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and digest of the basic kinds, and
    the spans of all kinds."""
    found, _ = find_secrets(read_documents(spark, data_dir), ["doc_id"])
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
