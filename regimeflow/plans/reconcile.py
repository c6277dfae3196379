"""Cross-checks between the regime, account, month and hour views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.plans import regimes, temporal, traders

VIEWS = ["regime", "account", "month", "hour", "direct"]


def pnl_reconciliation(spark: SparkSession, tagged_realized: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Realized net PnL totals of each view against the rows themselves."""
    x = F.col("net_pnl")
    direct = tagged_realized.agg(F.count(x).alias("trades"), F.coalesce(F.sum(x), F.lit(0.0)).alias("total_pnl"))
    regime = regimes.pnl_by_sentiment(spark, tagged_realized).agg(
        F.coalesce(F.sum("trades"), F.lit(0)).cast("long").alias("trades"), F.coalesce(F.sum("total_pnl"), F.lit(0.0)).alias("total_pnl")
    )
    account = traders.trader_profile(tagged_realized).agg(
        F.coalesce(F.sum("trades"), F.lit(0)).cast("long").alias("trades"), F.coalesce(F.sum("total_pnl"), F.lit(0.0)).alias("total_pnl")
    )
    month = temporal.monthly_cumulative_pnl(tagged_realized).agg(
        F.coalesce(F.sum("total_pnl"), F.lit(0.0)).alias("total_pnl")
    )
    month = month.withColumn("_one", F.lit(1)).join(direct.select("trades").withColumn("_one", F.lit(1)), "_one").drop("_one")
    hour = temporal.hourly_activity(tagged_realized).agg(
        F.coalesce(F.sum("trades"), F.lit(0)).cast("long").alias("trades"),
        F.coalesce(F.sum(F.col("trades") * F.col("mean_pnl")), F.lit(0.0)).alias("total_pnl"),
    )
    views = None
    for name, df in zip(VIEWS, [regime, account, month, hour, direct]):
        row = df.select(F.lit(name).alias("view"), F.col("trades").cast("long"), F.col("total_pnl").cast("double"))
        views = row if views is None else views.unionByName(row)
    ref = direct.select(F.col("trades").alias("_dt"), F.col("total_pnl").alias("_dp"), F.lit(1).alias("_one"))
    out = views.withColumn("_one", F.lit(1)).join(ref, "_one")
    close = F.abs(F.col("total_pnl") - F.col("_dp")) <= F.lit(rel_tol) * F.abs("_dp")
    return out.select("view", "trades", "total_pnl", ((F.col("trades") == F.col("_dt")) & close).alias("matches"))
