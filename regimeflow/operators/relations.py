"""Small relational building blocks shared by the analyses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.schema import REGIMES


def domain(spark: SparkSession, name: str, labels: Sequence[str], order_col: str | None = None) -> DataFrame:
    """A literal relation ``(name, <order_col>)`` holding labels in order.

    The rows are generated from literals inside the JVM (one-row range plus
    ``inline``), so reading the relation starts no Python worker.
    """
    order_col = order_col or f"{name}_order"
    cells = [F.struct(F.lit(label).cast("string").alias(name), F.lit(i).alias(order_col)) for i, label in enumerate(labels)]
    if not cells:
        return spark.createDataFrame([], f"`{name}` string, `{order_col}` int")
    return spark.range(1).select(F.inline(F.array(*cells)))


def regime_domain(spark: SparkSession) -> DataFrame:
    return domain(spark, "sentiment", REGIMES, "regime_order")


def complete_regimes(spark: SparkSession, df: DataFrame, fill: dict[str, Column] | None = None) -> DataFrame:
    """One row per regime in regime order; absent regimes get NULL measures.

    ``fill`` optionally replaces the NULL of chosen columns on absent regimes
    (for example a count that should read 0).
    """
    out = regime_domain(spark).join(F.broadcast(df), "sentiment", "left")
    if fill:
        out = out.withColumns({c: F.coalesce(F.col(c), v) for c, v in fill.items()})
    cols = ["sentiment"] + [c for c in df.columns if c != "sentiment"]
    return ordered_small(out, "regime_order").select(cols)


def ordered_small(df: DataFrame, *order) -> DataFrame:
    """Order a result whose size is bounded by a small literal domain (five
    regimes, thirty bins, ...) inside one partition: no range-partitioning
    pass for a handful of rows."""
    return df.coalesce(1).sortWithinPartitions(*order)
