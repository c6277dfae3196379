"""Exact, linearly interpolated quantiles per group.

For a group of n values sorted ascending, quantile q sits at position
``(n - 1) * q`` and is interpolated between its two neighbours (the default
of pandas and NumPy).

Two passes find it without sorting the values. An approximate percentile with
a guaranteed rank error brackets each position; then the values below a
bracket, inside it and above it are counted, those inside by value. Repeated
values collapse before the shuffle, and only the few distinct values inside a
bracket are ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A bracket's ends are off by at most one value in this many.
ACCURACY = 10_000

# Groups whose brackets (about 100 bytes each) may go to every task.
FEW_GROUPS = 10_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = ACCURACY,
    most_groups: int | None = None,
) -> DataFrame:
    """One row per group with at least one non-NULL value: keys + one
    column per probability. NULL values are skipped.

    ``most_groups`` is how many groups there can be, if the keys' domain tells.
    Brackets of up to FEW_GROUPS then go to the values, which stay where they
    are; otherwise Spark chooses the join by the brackets' size.
    """
    keys = list(keys)
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    slack = 2.0 / accuracy
    ends = [F.lit(min(1.0, max(0.0, p + side))) for p in probs for side in (-slack, slack)]
    rough = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", F.array(*ends), F.lit(accuracy)).alias("_ends")
    )
    wanted = [F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"), F.col("_ends")[2 * i].alias("from"), F.col("_ends")[2 * i + 1].alias("to")) for i, p in enumerate(probs)]
    brackets = rough.select(*[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)], "_n", F.array(*wanted).alias("_wanted"))
    if most_groups is not None and most_groups <= FEW_GROUPS:
        brackets = F.broadcast(brackets)
    same_group = [F.col(k).eqNullSafe(F.col(f"_k{j}")) for j, k in enumerate(keys)]
    placed = values.join(brackets, same_group).select(*keys, "_v", "_n", F.explode("_wanted").alias("_w"))
    side = F.when(F.col("_v") < F.col("_w.from"), -1).when(F.col("_v") > F.col("_w.to"), 1).otherwise(0)
    counted = (
        placed.select(*keys, "_n", F.col("_w.i").alias("_i"), F.col("_w.p").alias("_p"), side.alias("_side"), "_v")
        .groupBy(*keys, "_n", "_i", "_p", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_inside"))
        .agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_least"), F.max("_v").alias("_most"))
    )
    # The values beside a bracket are its neighbours in rank: the largest one
    # below it and the smallest one above it.
    order = Window.partitionBy(*keys, "_i").orderBy("_side", "_inside")
    position = (F.col("_n") - 1) * F.col("_p")
    ranked = counted.withColumn("_end", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_at", position)

    def value_at(rank):
        here = (rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_c"))
        return F.max(F.when(here, F.when(F.col("_side") < 0, F.col("_most")).otherwise(F.col("_least"))))

    found = ranked.groupBy(*keys, "_i").agg(
        value_at(F.floor("_at")).alias("_lo"), value_at(F.ceil("_at")).alias("_hi"), F.first("_at").alias("_at")
    )
    between = F.col("_lo") + (F.col("_at") - F.floor("_at")) * (F.col("_hi") - F.col("_lo"))
    return found.groupBy(*keys).agg(*[F.max(F.when(F.col("_i") == i, between)).alias(n) for i, n in enumerate(names)])
