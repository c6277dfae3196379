"""Approximate analyses for very large inputs, and sampling.

Each uses a mergeable sketch built into Spark, so partial sketches combine
on the map side and the shuffle carries one small sketch per group and task:

* quantiles: Greenwald-Khanna (``percentile_approx``), rank error 1/accuracy
* distinct counts: HyperLogLog++ (``approx_count_distinct``)
* heavy hitters: frequent-items sketch (``approx_top_k``)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.operators.relations import domain, ordered_small
from regimeflow.schema import REGIMES

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_pnl_quantiles(
    spark: SparkSession, tagged_realized: DataFrame, probs: list[float] | None = None, accuracy: int = 1000
) -> DataFrame:
    """Approximate net PnL percentiles per regime; the rank of each value is
    within ``n / accuracy`` of the target rank. ``n`` is exact."""
    probs = probs or QUANTILES
    agg = (
        tagged_realized.where(F.col("net_pnl").isNotNull())
        .groupBy("sentiment")
        .agg(
            F.percentile_approx("net_pnl", [float(p) for p in probs], accuracy).alias("_v"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    qs = F.array(*[F.lit(float(p)) for p in probs])
    long = agg.select("sentiment", "n", F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_i", "_z"))
    order = domain(spark, "sentiment", REGIMES, "regime_order")
    out = ordered_small(long.join(F.broadcast(order), "sentiment"), "regime_order", "_i")
    return out.select("sentiment", F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), "n")


def approx_daily_active_accounts(trades: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts per day (HyperLogLog++, relative standard
    deviation ``relative_sd``) and the exact row count."""
    return (
        trades.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.approx_count_distinct("account", relative_sd).alias("_est"),
            F.count("account").alias("_named"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select(
            "date",
            F.when(F.col("_named") > 0, F.greatest(F.col("_est"), F.lit(1))).otherwise(F.lit(0)).cast("long").alias("accounts"),
            "trades",
        )
        .orderBy("date")
    )


def approx_heavy_coins(tagged: DataFrame, share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Coins holding at least ``share`` of tagged rows, with estimated counts.

    The frequent-items sketch tracks ``tracked`` items; its count error is at
    most a few rows per thousand tracked slots of the total, far inside half
    of ``share``. Coins are reported when their estimate reaches
    three quarters of the threshold, so every heavy coin is kept and no coin
    below half of it can appear.
    """
    coins = tagged.where(F.col("coin").isNotNull()).select("coin")
    k = int(1.0 / share) * 2
    sketch = coins.agg(F.count(F.lit(1)).alias("N"), F.expr(f"approx_top_k(coin, {k}, {tracked})").alias("top"))
    items = sketch.select("N", F.explode("top").alias("t")).select("N", F.col("t.item").alias("coin"), F.col("t.count").alias("trades"))
    return items.where(F.col("trades") >= F.lit(0.75 * share) * F.col("N")).select("coin", F.col("trades").cast("long")).orderBy(
        F.desc("trades"), "coin"
    )


def stratified_trade_sample(tagged_realized: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Independent Bernoulli sample of each regime's rows with the same
    probability (a sampling operator: keeping a fraction is its purpose)."""
    return tagged_realized.sampleBy("sentiment", {r: fraction for r in REGIMES}, seed)
