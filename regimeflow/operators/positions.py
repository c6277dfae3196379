"""Global positions in a total order without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned and sorted by Spark's own ``orderBy``;
each partition numbers its rows, a reliable checkpoint freezes that
numbering, and a table with one row per partition supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimeflow.session import shared_dir


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based, gap-free position in the given order."""
    shared_dir(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint()
    )
    blocks = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_rid").alias("_first"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: tiny, so the unpartitioned window is harmless.
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    out = numbered.join(F.broadcast(offsets.select("_pid", "_first", "_offset")), "_pid")
    out = out.withColumn(name, F.col("_offset") + F.col("_rid") - F.col("_first") + 1)
    return out.drop("_pid", "_rid", "_first", "_offset")


def global_rank(df: DataFrame, value: str, name: str = "rank") -> DataFrame:
    """``df`` plus ``1 + (number of rows with a smaller value)``: ties share
    the least position of their value (SQL ``rank()`` in ascending order)."""
    positioned = global_row_number(df, [F.col(value).asc_nulls_first()], "_pos")
    firsts = positioned.groupBy(value).agg(F.min("_pos").alias(name))
    return positioned.join(firsts, positioned[value].eqNullSafe(firsts[value])).select(
        positioned["*"], firsts[name]
    ).drop("_pos")
