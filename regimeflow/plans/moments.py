"""Net PnL moments that several results of the report are made from.

One scan of the trades leaves a count, total and squared deviation for each
day, account, regime and strategy. These add up to the moments of any coarser
group, so the findings need no further scan. Squared deviations are merged
around the groups' means, which loses no digits to large totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.plans import regimes, significance, temporal, traders
from regimeflow.session import shared_dir


def pnl_cells(tagged_realized: DataFrame) -> DataFrame:
    """``rows``, ``n`` (non-NULL net PnL), ``total``, ``wins`` and ``spread``
    (squared deviations from the cell's mean) by date, account, regime and
    strategy, kept as a checkpoint."""
    shared_dir(tagged_realized.sparkSession)
    x = F.col("net_pnl")
    return (
        tagged_realized.groupBy("date", "account", "sentiment", regimes.strategy_label().alias("strategy"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(x).alias("n"),
            F.sum(x).alias("total"),
            F.count_if(x > 0).alias("wins"),
            (F.var_pop(x) * F.count(x)).alias("spread"),
        )
        .checkpoint()
    )


def _mean() -> F.Column:
    return F.try_divide(F.sum("total"), F.sum("n"))


def regime_means(cells: DataFrame) -> DataFrame:
    """Mean net PnL and win rate per regime that occurs."""
    return cells.groupBy("sentiment").agg(_mean().alias("mean_pnl"), (F.sum("wins") / F.sum("rows")).alias("win_rate"))


def regime_moments(cells: DataFrame) -> DataFrame:
    """``n, mean, var`` of net PnL per regime that has any."""
    known = cells.where("n > 0")
    means = known.groupBy("sentiment").agg(_mean().alias("mean"))
    away = F.col("total") / F.col("n") - F.col("mean")
    # At most five means.
    return (
        known.join(F.broadcast(means), "sentiment")
        .groupBy("sentiment", "mean")
        .agg(F.sum("n").alias("n"), (F.sum(F.col("spread") + F.col("n") * away * away) / F.sum("n")).alias("var"))
    )


def headline_tests(cells: DataFrame, index: DataFrame) -> DataFrame:
    """The ANOVA and Pearson rows of ``statistical_tests``."""
    daily = cells.groupBy("date").agg(_mean().alias("mean_pnl"))
    return significance.headline_tests(regime_moments(cells), temporal.beside_index(daily, index))


def trader_summary(cells: DataFrame) -> DataFrame:
    return traders.trader_summary(cells.groupBy("account").agg(F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_pnl")))


def strategy_comparison(spark: SparkSession, cells: DataFrame) -> DataFrame:
    named = cells.where("strategy is not null")
    return regimes.in_strategy_order(spark, named.groupBy("strategy").agg(_mean().alias("avg_net_pnl")))
