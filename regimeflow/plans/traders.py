"""Trader profiles, rankings, cohorts and per-account behaviour.

Accounts are compared as exact text. Every per-account aggregate groups by
account with map-side partial aggregation, so an account holding a tenth of
all fills costs one partial row per task, not a hot task. Per-account
sequences (equity curves, streaks, rolling sums) first collapse trades to one
row per account and day, which bounds each account's window by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import realized_flag, sum_or_zero, win_rate
from regimeflow.functions.stats import t_test_p_from_r
from regimeflow.operators.positions import global_rank, global_row_number
from regimeflow.operators.relations import complete_regimes
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.schema import RATIO_GUARD



def trader_profile(tagged_realized: DataFrame) -> DataFrame:
    """One row per account: PnL totals, win rate, volume, extremes,
    deviation, Sharpe proxy (not annualized) and profitability label;
    ordered by total PnL descending, ties by account."""
    x = F.col("net_pnl")
    agg = tagged_realized.groupBy("account").agg(
        F.count(x).alias("trades"),
        sum_or_zero(x).alias("total_pnl"),
        F.avg(x).alias("mean_pnl"),
        win_rate(x).alias("win_rate"),
        sum_or_zero("size_usd").alias("total_volume"),
        F.avg("size_usd").alias("avg_size"),
        F.min(x).alias("max_loss"),
        F.max(x).alias("max_win"),
        F.stddev_samp(x).alias("pnl_std"),
    )
    return agg.select(
        "*",
        (F.col("mean_pnl") / (F.col("pnl_std") + F.lit(RATIO_GUARD))).alias("sharpe_proxy"),
        F.when(F.col("total_pnl") > 0, "Profitable").otherwise("Unprofitable").alias("profitability"),
    ).orderBy(F.desc("total_pnl"), "account")


TRADER_PROFILE_SQL = CLEAN_RELATIONS_SQL + """
SELECT account, CAST(count(net_pnl) AS BIGINT) AS trades, coalesce(sum(net_pnl), 0) AS total_pnl,
       avg(net_pnl) AS mean_pnl, count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate,
       coalesce(sum(size_usd), 0) AS total_volume, avg(size_usd) AS avg_size,
       min(net_pnl) AS max_loss, max(net_pnl) AS max_win, stddev_samp(net_pnl) AS pnl_std,
       avg(net_pnl) / (stddev_samp(net_pnl) + 1e-9) AS sharpe_proxy,
       CASE WHEN coalesce(sum(net_pnl), 0) > 0 THEN 'Profitable' ELSE 'Unprofitable' END AS profitability
FROM tagged_realized GROUP BY account ORDER BY total_pnl DESC, account
"""

_PROFILE_CTE = """,
profile AS (
  SELECT account, coalesce(sum(net_pnl), 0) AS total_pnl, coalesce(sum(size_usd), 0) AS total_volume,
         count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate
  FROM tagged_realized GROUP BY account)
"""


def trader_summary(profile: DataFrame) -> DataFrame:
    """One row: profitable accounts, all accounts, best and worst totals."""
    return profile.agg(
        F.count_if(F.col("total_pnl") > 0).alias("profitable"),
        F.count(F.lit(1)).alias("traders"),
        F.max("total_pnl").alias("best_pnl"),
        F.min("total_pnl").alias("worst_pnl"),
    )


TRADER_SUMMARY_SQL = CLEAN_RELATIONS_SQL + _PROFILE_CTE + """
SELECT CAST(count(*) FILTER (WHERE total_pnl > 0) AS BIGINT) AS profitable, CAST(count(*) AS BIGINT) AS traders,
       max(total_pnl) AS best_pnl, min(total_pnl) AS worst_pnl FROM profile
"""


def trader_ranking(profile: DataFrame) -> DataFrame:
    """Accounts by total PnL (position 1 the greatest, ties by account) with
    short labels, volume in millions and win rate in percent."""
    ranked = global_row_number(
        profile.select("account", "total_pnl", "total_volume", "win_rate"),
        [F.desc("total_pnl"), F.asc("account")],
    )
    return ranked.select(
        "position",
        F.concat(F.lit("T"), F.col("position").cast("string")).alias("label"),
        "account",
        "total_pnl",
        (F.col("total_volume") / 1e6).alias("volume_millions"),
        (F.col("win_rate") * 100).alias("win_rate_pct"),
    ).orderBy("position")


TRADER_RANKING_SQL = CLEAN_RELATIONS_SQL + _PROFILE_CTE + """
SELECT row_number() OVER (ORDER BY total_pnl DESC, account) AS position,
       'T' || CAST(row_number() OVER (ORDER BY total_pnl DESC, account) AS VARCHAR) AS label,
       account, total_pnl, total_volume / 1e6 AS volume_millions, win_rate * 100 AS win_rate_pct
FROM profile ORDER BY position
"""


def trader_cohorts(profile: DataFrame, k: int = 5) -> DataFrame:
    """The first and last k accounts of the profile order (total PnL
    descending, ties by account). Both are top-k reports computed with
    ``orderBy().limit()``; with fewer than 2k accounts they overlap."""
    top = profile.orderBy(F.desc("total_pnl"), F.asc("account")).limit(k).select(F.lit("top").alias("cohort"), "account")
    bottom = (
        profile.orderBy(F.asc("total_pnl"), F.desc("account"))
        .limit(k)
        .select(F.lit("bottom").alias("cohort"), "account")
    )
    return top.unionByName(bottom)


TRADER_COHORTS_SQL = CLEAN_RELATIONS_SQL + _PROFILE_CTE + """
SELECT * FROM (SELECT 'top' AS cohort, account FROM profile ORDER BY total_pnl DESC, account LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'bottom' AS cohort, account FROM profile ORDER BY total_pnl ASC, account DESC LIMIT 5)
"""


def cohort_comparison(spark: SparkSession, tagged_realized: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per regime, mean net PnL and win percentage pooled over the trades of
    each cohort (an account in both cohorts counts in both)."""
    x = F.col("net_pnl")
    # The cohorts hold at most 2k accounts: a broadcast join filters and,
    # for an account in both cohorts, duplicates its trades once per cohort.
    rows = tagged_realized.join(F.broadcast(cohorts), "account")
    agg = rows.groupBy("sentiment").agg(
        F.avg(F.when(F.col("cohort") == "top", x)).alias("top_mean_pnl"),
        F.avg(F.when(F.col("cohort") == "bottom", x)).alias("bottom_mean_pnl"),
        (100 * F.try_divide(F.count_if((F.col("cohort") == "top") & (x > 0)), F.count_if(F.col("cohort") == "top"))).alias("top_win_pct"),
        (100 * F.try_divide(F.count_if((F.col("cohort") == "bottom") & (x > 0)), F.count_if(F.col("cohort") == "bottom"))).alias("bottom_win_pct"),
    )
    return complete_regimes(spark, agg)


COHORT_COMPARISON_SQL = CLEAN_RELATIONS_SQL + _PROFILE_CTE + """,
cohorts AS (
  SELECT * FROM (SELECT 'top' AS cohort, account FROM profile ORDER BY total_pnl DESC, account LIMIT 5)
  UNION ALL
  SELECT * FROM (SELECT 'bottom' AS cohort, account FROM profile ORDER BY total_pnl ASC, account DESC LIMIT 5)),
agg AS (
  SELECT t.sentiment,
         avg(net_pnl) FILTER (WHERE cohort = 'top') AS top_mean_pnl,
         avg(net_pnl) FILTER (WHERE cohort = 'bottom') AS bottom_mean_pnl,
         100.0 * count(*) FILTER (WHERE cohort = 'top' AND net_pnl > 0) / nullif(count(*) FILTER (WHERE cohort = 'top'), 0) AS top_win_pct,
         100.0 * count(*) FILTER (WHERE cohort = 'bottom' AND net_pnl > 0) / nullif(count(*) FILTER (WHERE cohort = 'bottom'), 0) AS bottom_win_pct
  FROM tagged_realized t JOIN cohorts c USING (account) GROUP BY t.sentiment)
SELECT r.sentiment, top_mean_pnl, bottom_mean_pnl, top_win_pct, bottom_win_pct
FROM regimes r LEFT JOIN agg USING (sentiment) ORDER BY r.regime_order
"""


def trader_percentile_rank(profile: DataFrame) -> DataFrame:
    """Each account's rank (1 + accounts with a smaller total) and
    ``(rank - 1) / (n - 1)``, 0 for a single account."""
    n = profile.count()
    ranked = global_rank(profile.select("account", "total_pnl"), "total_pnl", "rank")
    denom = max(n - 1, 1)
    return ranked.select(
        "account", "total_pnl", "rank", ((F.col("rank") - 1) / F.lit(float(denom))).alias("pct_rank")
    ).orderBy("rank", "account")


TRADER_PERCENTILE_RANK_SQL = CLEAN_RELATIONS_SQL + _PROFILE_CTE + """
SELECT account, total_pnl, rank() OVER (ORDER BY total_pnl) AS rank,
       CASE WHEN count(*) OVER () > 1 THEN (rank() OVER (ORDER BY total_pnl) - 1) / (count(*) OVER () - 1) ELSE 0.0 END AS pct_rank
FROM profile ORDER BY rank, account
"""


def account_sentiment_pnl(tagged_realized: DataFrame) -> DataFrame:
    """Net PnL statistics per account and regime that occur together."""
    x = F.col("net_pnl")
    return tagged_realized.groupBy("account", "sentiment").agg(
        F.count(x).alias("trades"), sum_or_zero(x).alias("total_pnl"), F.avg(x).alias("mean_pnl"), win_rate(x).alias("win_rate")
    )


ACCOUNT_SENTIMENT_PNL_SQL = CLEAN_RELATIONS_SQL + """
SELECT account, sentiment, CAST(count(net_pnl) AS BIGINT) AS trades, coalesce(sum(net_pnl), 0) AS total_pnl,
       avg(net_pnl) AS mean_pnl, count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate
FROM tagged_realized GROUP BY account, sentiment
"""


def account_coin_activity(trades: DataFrame) -> DataFrame:
    """Fills, USD volume, buy share and realized net PnL per account and
    coin, in one pass over all trades."""
    return (
        trades.where(F.col("coin").isNotNull())
        .groupBy("account", "coin")
        .agg(
            F.count(F.lit(1)).alias("fills"),
            sum_or_zero("size_usd").alias("volume_usd"),
            (F.count_if(F.col("side") == "BUY") / F.count(F.lit(1))).alias("buy_share"),
            sum_or_zero(F.when(realized_flag(), F.col("net_pnl"))).alias("realized_pnl"),
        )
    )


ACCOUNT_COIN_ACTIVITY_SQL = CLEAN_RELATIONS_SQL + """
SELECT account, coin, CAST(count(*) AS BIGINT) AS fills, coalesce(sum(size_usd), 0) AS volume_usd,
       count(*) FILTER (WHERE side = 'BUY') / count(*) AS buy_share,
       coalesce(sum(net_pnl) FILTER (WHERE closed_pnl IS DISTINCT FROM 0), 0) AS realized_pnl
FROM clean_trades WHERE coin IS NOT NULL GROUP BY account, coin
"""


def daily_account_pnl(realized: DataFrame) -> DataFrame:
    """Realized net PnL per account and wall-clock day."""
    return (
        realized.where(F.col("date").isNotNull() & F.col("net_pnl").isNotNull())
        .groupBy("account", "date")
        .agg(F.sum("net_pnl").alias("daily_pnl"))
    )


def account_drawdown(realized: DataFrame) -> DataFrame:
    """Each account's equity curve from daily realized net PnL, starting
    at 0: final equity, peak (counting the start) and largest fall from a
    running peak."""
    daily = daily_account_pnl(realized)
    by_day = Window.partitionBy("account").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    curve = daily.withColumn("equity", F.sum("daily_pnl").over(by_day))
    curve = curve.withColumn("peak", F.greatest(F.max("equity").over(by_day), F.lit(0.0)))
    return curve.groupBy("account").agg(
        F.count(F.lit(1)).alias("days"),
        F.max_by("equity", "date").alias("final_pnl"),
        F.greatest(F.max("equity"), F.lit(0.0)).alias("peak_pnl"),
        F.max(F.col("peak") - F.col("equity")).alias("max_drawdown"),
    )


ACCOUNT_DRAWDOWN_SQL = CLEAN_RELATIONS_SQL + """,
daily AS (SELECT account, date, sum(net_pnl) AS daily_pnl FROM realized
          WHERE date IS NOT NULL AND net_pnl IS NOT NULL GROUP BY account, date),
curve AS (SELECT account, date,
                 sum(daily_pnl) OVER (PARTITION BY account ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS equity
          FROM daily),
peaks AS (SELECT *, greatest(max(equity) OVER (PARTITION BY account ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS peak FROM curve)
SELECT account, CAST(count(*) AS BIGINT) AS days, arg_max(equity, date) AS final_pnl,
       greatest(max(equity), 0) AS peak_pnl, max(peak - equity) AS max_drawdown
FROM peaks GROUP BY account
"""


def account_activity_streaks(trades: DataFrame) -> DataFrame:
    """Each account's distinct trading days and longest run of consecutive
    calendar days (earliest run on ties), by gaps and islands."""
    days = trades.where(F.col("date").isNotNull()).select("account", "date").distinct()
    order = Window.partitionBy("account").orderBy("date")
    islands = days.withColumn("_island", F.date_sub("date", F.row_number().over(order).cast("int")))
    runs = islands.groupBy("account", "_island").agg(F.count(F.lit(1)).alias("len"), F.min("date").alias("start"))
    best = runs.groupBy("account").agg(
        F.sum("len").alias("active_days"),
        F.max(F.struct(F.col("len"), (-F.unix_date("start")).alias("neg"), F.col("start"))).alias("_best"),
    )
    return best.select(
        "account", "active_days", F.col("_best.len").alias("longest_streak"), F.col("_best.start").alias("streak_start")
    )


ACCOUNT_ACTIVITY_STREAKS_SQL = CLEAN_RELATIONS_SQL + """,
days AS (SELECT DISTINCT account, date FROM clean_trades WHERE date IS NOT NULL),
isl AS (SELECT account, date, date - CAST(row_number() OVER (PARTITION BY account ORDER BY date) AS INTEGER) AS island FROM days),
runs AS (SELECT account, island, count(*) AS len, min(date) AS start FROM isl GROUP BY account, island),
ranked AS (SELECT *, row_number() OVER (PARTITION BY account ORDER BY len DESC, start) AS rn,
                  sum(len) OVER (PARTITION BY account) AS active_days FROM runs)
SELECT account, CAST(active_days AS BIGINT) AS active_days, CAST(len AS BIGINT) AS longest_streak, start AS streak_start
FROM ranked WHERE rn = 1
"""


def account_tenure(trades: DataFrame) -> DataFrame:
    """First and last trade, active days, rows and realized rows per account."""
    return (
        trades.where(F.col("ts").isNotNull())
        .groupBy("account")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("date").alias("active_days"),
            F.count(F.lit(1)).alias("trades"),
            F.count_if(realized_flag()).alias("realized"),
        )
    )


ACCOUNT_TENURE_SQL = CLEAN_RELATIONS_SQL + """
SELECT account, min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(DISTINCT date) AS BIGINT) AS active_days,
       CAST(count(*) AS BIGINT) AS trades, CAST(count(*) FILTER (WHERE closed_pnl IS DISTINCT FROM 0) AS BIGINT) AS realized
FROM clean_trades WHERE ts IS NOT NULL GROUP BY account
"""


def rolling_account_pnl_30d(realized: DataFrame, days: int = 30) -> DataFrame:
    """Per account and trading day: that day's realized net PnL and the sum
    and count of trading days over the trailing calendar window."""
    daily = daily_account_pnl(realized).withColumn("_d", F.unix_date("date"))
    span = Window.partitionBy("account").orderBy("_d").rangeBetween(-(days - 1), 0)
    return daily.select(
        "account", "date", "daily_pnl",
        F.sum("daily_pnl").over(span).alias("pnl_30d"),
        F.count(F.lit(1)).over(span).alias("days_30d"),
    )


ROLLING_ACCOUNT_PNL_30D_SQL = CLEAN_RELATIONS_SQL + """,
daily AS (SELECT account, date, sum(net_pnl) AS daily_pnl FROM realized
          WHERE date IS NOT NULL AND net_pnl IS NOT NULL GROUP BY account, date)
SELECT account, date, daily_pnl,
       sum(daily_pnl) OVER w AS pnl_30d, CAST(count(*) OVER w AS BIGINT) AS days_30d
FROM daily WINDOW w AS (PARTITION BY account ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def pearson(x: str, y: str) -> F.Column:
    """Aggregate: sample Pearson correlation, NULL when either side is
    constant (instead of a division-by-zero error)."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def account_sentiment_correlation(tagged_realized: DataFrame, index: DataFrame) -> DataFrame:
    """Per account: correlation of its daily mean net PnL with the index
    value of each index row of that day, and the t-test p-value."""
    daily = (
        tagged_realized.where(F.col("net_pnl").isNotNull())
        .groupBy("account", "date")
        .agg(F.avg("net_pnl").alias("mean_pnl"))
    )
    pairs = daily.join(index.select("date", "fg_value"), "date").where(F.col("fg_value").isNotNull())
    agg = pairs.groupBy("account").agg(
        F.count(F.lit(1)).alias("n"), pearson("fg_value", "mean_pnl").alias("_r")
    )
    r = F.when(F.col("n") >= 3, F.col("_r"))
    return agg.select("account", "n", r.alias("pearson_r"), t_test_p_from_r(r, F.col("n")).alias("p_value"))


def _account_correlation_sql() -> str:
    from regimeflow.plans.significance import t_test_p_sql

    return CLEAN_RELATIONS_SQL + """,
daily AS (SELECT account, date, avg(net_pnl) AS mean_pnl FROM tagged_realized WHERE net_pnl IS NOT NULL GROUP BY account, date),
pairs AS (SELECT d.account, CAST(i.fg_value AS DOUBLE) AS x, d.mean_pnl AS y
          FROM daily d JOIN clean_index i ON i.date = d.date WHERE i.fg_value IS NOT NULL),
c AS (SELECT account, count(*) AS n,
             CASE WHEN count(*) >= 3 THEN covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) END AS r
      FROM pairs GROUP BY account),
cp AS (""" + t_test_p_sql("c", "account") + """)
SELECT account, CAST(n AS BIGINT) AS n, r AS pearson_r, p_value FROM cp
"""


ACCOUNT_SENTIMENT_CORRELATION_SQL = _account_correlation_sql()
