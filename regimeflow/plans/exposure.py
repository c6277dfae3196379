"""Exposure analyses: where volume and strategy results sit across accounts,
coins and regimes.

* ``account_regime_exposure``  each account's traded USD volume per regime
                               and its share of the account's volume, with
                               the realized net PnL earned in that regime:
                               the share shows market timing, the PnL per
                               regime shows skill within a regime
* ``coin_regime_rotation``     each coin's share of all traded volume on
                               regime-change days against stable days
* ``strategy_by_account``      the four contrarian/trend strategies' net PnL
                               per account, with each account's share of the
                               strategy's pooled PnL
* ``account_regime_positioning`` each account's long share of opening trades
                               in fear against greed: who leans against the
                               crowd and who follows it

Every analysis aggregates with partial (map-side) combining first; the
windows and joins that follow run on the aggregated rows only (at most five
per account, one per coin, four strategies), so a hot account or coin never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import realized_flag, sum_or_zero, win_rate
from regimeflow.plans.dynamics import DAY_LABELS_CTE, day_kinds
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.plans.regimes import OPEN_LONG, OPEN_SHORT, strategy_label


def account_regime_exposure(tagged: DataFrame) -> DataFrame:
    """Per account and regime that occur together: fills, USD volume, the
    volume's share of the account's tagged volume (NULL when that total is
    0), and the count, sum and mean of realized net PnL."""
    realized_pnl = F.when(realized_flag(), F.col("net_pnl"))
    agg = tagged.groupBy("account", "sentiment").agg(
        F.count(F.lit(1)).alias("fills"),
        sum_or_zero("size_usd").alias("volume_usd"),
        F.count(realized_pnl).alias("realized_trades"),
        sum_or_zero(realized_pnl).alias("realized_pnl"),
        F.avg(realized_pnl).alias("mean_realized_pnl"),
    )
    account_total = F.sum("volume_usd").over(Window.partitionBy("account"))
    share = F.when(account_total != 0, F.lit(100.0) * F.col("volume_usd") / account_total)
    return agg.select(
        "account", "sentiment", "fills", "volume_usd", share.alias("share_pct"),
        "realized_trades", "realized_pnl", "mean_realized_pnl",
    )


ACCOUNT_REGIME_EXPOSURE_SQL = CLEAN_RELATIONS_SQL + """,
agg AS (SELECT account, sentiment, CAST(count(*) AS BIGINT) AS fills, coalesce(sum(size_usd), 0) AS volume_usd,
               CAST(count(net_pnl) FILTER (WHERE closed_pnl IS DISTINCT FROM 0) AS BIGINT) AS realized_trades,
               coalesce(sum(net_pnl) FILTER (WHERE closed_pnl IS DISTINCT FROM 0), 0) AS realized_pnl,
               avg(net_pnl) FILTER (WHERE closed_pnl IS DISTINCT FROM 0) AS mean_realized_pnl
        FROM tagged GROUP BY account, sentiment)
SELECT account, sentiment, fills, volume_usd,
       CASE WHEN sum(volume_usd) OVER (PARTITION BY account) <> 0
            THEN 100.0 * volume_usd / sum(volume_usd) OVER (PARTITION BY account) END AS share_pct,
       realized_trades, realized_pnl, mean_realized_pnl
FROM agg
"""


def account_regime_positioning(tagged: DataFrame) -> DataFrame:
    """Per account with opening trades in a fear or greed regime (extreme ones
    included): how many it opened in each and the long share of them in percent
    (NULL without any). ``lean_pct`` is the share in fear minus the share in
    greed; ``positioning`` is 'contrarian' if the fear share is greater,
    'crowd' if the greed share is, and 'even' if both are the same fraction.
    """
    fear, greed = (F.col("sentiment").isin(mood, f"Extreme {mood}") for mood in ("Fear", "Greed"))
    long = F.col("direction") == OPEN_LONG
    counts = (
        tagged.where(F.col("direction").isin(OPEN_LONG, OPEN_SHORT) & (fear | greed))
        .groupBy("account")
        .agg(
            F.count_if(fear).alias("fear_opens"),
            F.count_if(greed).alias("greed_opens"),
            F.count_if(fear & long).alias("fear_longs"),
            F.count_if(greed & long).alias("greed_longs"),
        )
    )
    share = lambda mood: F.when(F.col(f"{mood}_opens") > 0, F.lit(100.0) * F.col(f"{mood}_longs") / F.col(f"{mood}_opens"))
    # Fractions are compared by whole numbers, wide enough for any counts.
    wide = lambda name: F.col(name).cast("decimal(18,0)")
    in_fear, in_greed = wide("fear_longs") * wide("greed_opens"), wide("greed_longs") * wide("fear_opens")
    positioning = F.when(in_fear > in_greed, "contrarian").when(in_fear < in_greed, "crowd").otherwise("even")
    return counts.select(
        "account",
        "fear_opens",
        "greed_opens",
        share("fear").alias("fear_long_pct"),
        share("greed").alias("greed_long_pct"),
        (share("fear") - share("greed")).alias("lean_pct"),
        F.when((F.col("fear_opens") > 0) & (F.col("greed_opens") > 0), positioning).alias("positioning"),
    )


ACCOUNT_REGIME_POSITIONING_SQL = CLEAN_RELATIONS_SQL + """,
opens AS (SELECT account, sentiment LIKE '%Fear' AS fear, CAST(direction = 'Open Long' AS INTEGER) AS long
          FROM tagged WHERE direction IN ('Open Long', 'Open Short') AND sentiment <> 'Neutral'),
agg AS (SELECT account, count(*) FILTER (WHERE fear) AS nf, sum(long) FILTER (WHERE fear) AS lf,
               count(*) FILTER (WHERE NOT fear) AS ng, sum(long) FILTER (WHERE NOT fear) AS lg
        FROM opens GROUP BY account)
SELECT account, CAST(nf AS BIGINT) AS fear_opens, CAST(ng AS BIGINT) AS greed_opens,
       100.0 * lf / nullif(nf, 0) AS fear_long_pct, 100.0 * lg / nullif(ng, 0) AS greed_long_pct,
       100.0 * lf / nullif(nf, 0) - 100.0 * lg / nullif(ng, 0) AS lean_pct,
       CASE sign(lf * ng - lg * nf) WHEN 1 THEN 'contrarian' WHEN -1 THEN 'crowd' WHEN 0 THEN 'even' END AS positioning
FROM agg
"""


def coin_regime_rotation(index: DataFrame, tagged: DataFrame) -> DataFrame:
    """Per coin traded on a change or stable day: its USD volume on each
    kind of day, its share of all coins' volume on that kind of day (NULL
    when that total is 0), and the change-day share minus the stable-day
    share (NULL when either is NULL).

    A change day is a labelled day whose label differs from the day
    before; a stable day repeats it. Days whose day before has no label are
    left out, as are fills without a coin.
    """
    kinds = day_kinds(index).where(F.col("day_kind").isin("change", "stable"))
    # One row per calendar day: the side grows with the calendar, not the fills.
    rows = tagged.where(F.col("coin").isNotNull()).join(F.broadcast(kinds), "date")
    size = F.coalesce(F.col("size_usd"), F.lit(0.0))
    per_coin = rows.groupBy("coin").agg(
        F.sum(F.when(F.col("day_kind") == "change", size).otherwise(0.0)).alias("change_volume_usd"),
        F.sum(F.when(F.col("day_kind") == "stable", size).otherwise(0.0)).alias("stable_volume_usd"),
    )
    # The totals run over one row per coin.
    every_coin = Window.partitionBy()
    change_total = F.sum("change_volume_usd").over(every_coin)
    stable_total = F.sum("stable_volume_usd").over(every_coin)
    out = per_coin.select(
        "coin", "change_volume_usd", "stable_volume_usd",
        F.when(change_total != 0, F.lit(100.0) * F.col("change_volume_usd") / change_total).alias("change_share_pct"),
        F.when(stable_total != 0, F.lit(100.0) * F.col("stable_volume_usd") / stable_total).alias("stable_share_pct"),
    )
    return out.withColumn("rotation_pct", F.col("change_share_pct") - F.col("stable_share_pct"))


COIN_REGIME_ROTATION_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + """,
kinds AS (SELECT a.date, CASE WHEN b.label = a.label THEN 'stable' ELSE 'change' END AS day_kind
          FROM day_labels a JOIN day_labels b ON b.date = a.date - 1
          WHERE a.label IS NOT NULL AND b.label IS NOT NULL),
per_coin AS (SELECT coin,
                    coalesce(sum(coalesce(size_usd, 0)) FILTER (WHERE day_kind = 'change'), 0) AS change_volume_usd,
                    coalesce(sum(coalesce(size_usd, 0)) FILTER (WHERE day_kind = 'stable'), 0) AS stable_volume_usd
             FROM tagged t JOIN kinds k ON k.date = t.date WHERE coin IS NOT NULL GROUP BY coin),
shares AS (SELECT coin, change_volume_usd, stable_volume_usd,
                  CASE WHEN sum(change_volume_usd) OVER () <> 0 THEN 100.0 * change_volume_usd / sum(change_volume_usd) OVER () END AS change_share_pct,
                  CASE WHEN sum(stable_volume_usd) OVER () <> 0 THEN 100.0 * stable_volume_usd / sum(stable_volume_usd) OVER () END AS stable_share_pct
           FROM per_coin)
SELECT *, change_share_pct - stable_share_pct AS rotation_pct FROM shares
"""


def strategy_by_account(tagged_realized: DataFrame) -> DataFrame:
    """Per account and strategy that occur together: trades with a net PnL,
    their total and mean, the win rate, and the account's share of the
    strategy's pooled net PnL over all accounts (NULL when that total is 0).

    The pooled totals are four rows, aggregated from the per-account rows
    and broadcast back to them, so the per-account rows are never gathered
    into one partition per strategy.
    """
    x = F.col("net_pnl")
    per_account = (
        tagged_realized.select("account", strategy_label().alias("strategy"), "net_pnl")
        .where(F.col("strategy").isNotNull())
        .groupBy("account", "strategy")
        .agg(F.count(x).alias("trades"), sum_or_zero(x).alias("total_pnl"), F.avg(x).alias("avg_net_pnl"), win_rate(x).alias("win_rate"))
    )
    pooled = per_account.groupBy("strategy").agg(F.sum("total_pnl").alias("_pooled"))
    out = per_account.join(F.broadcast(pooled), "strategy")
    share = F.when(F.col("_pooled") != 0, F.lit(100.0) * F.col("total_pnl") / F.col("_pooled"))
    return out.select("account", "strategy", "trades", "total_pnl", "avg_net_pnl", "win_rate", share.alias("pnl_share_pct"))


STRATEGY_BY_ACCOUNT_SQL = CLEAN_RELATIONS_SQL + """,
s AS (SELECT * FROM (VALUES ('Contrarian Buy (Buy in Fear)', 'BUY', 'Fear'),
                            ('Trend Buy (Buy in Greed)', 'BUY', 'Greed'),
                            ('Contrarian Sell (Sell in Greed)', 'SELL', 'Greed'),
                            ('Trend Sell (Sell in Fear)', 'SELL', 'Fear')) v(strategy, side, mood)),
per_account AS (SELECT t.account, s.strategy, CAST(count(net_pnl) AS BIGINT) AS trades, coalesce(sum(net_pnl), 0) AS total_pnl,
                       avg(net_pnl) AS avg_net_pnl, count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate
                FROM tagged_realized t JOIN s ON t.side = s.side AND t.sentiment IN (s.mood, 'Extreme ' || s.mood)
                GROUP BY t.account, s.strategy)
SELECT account, strategy, trades, total_pnl, avg_net_pnl, win_rate,
       CASE WHEN sum(total_pnl) OVER (PARTITION BY strategy) <> 0
            THEN 100.0 * total_pnl / sum(total_pnl) OVER (PARTITION BY strategy) END AS pnl_share_pct
FROM per_account
"""
