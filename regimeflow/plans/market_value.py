"""What accounts earned with open positions valued at market prices.

An account earns on a day what its position of the evening before gains in
price. Summed over days, that is the same as crediting every fill with all
later price changes of its coin. Those are worked out once per coin, day and
regime, so no account's position has to be followed from day to day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import nan_to_null, utc_day
from regimeflow.plans.dynamics import DAY_LABELS_CTE, day_labels
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.schema import REGIMES

UNKNOWN = "Unknown"
NAMES = [*REGIMES, UNKNOWN]


def _usable(c: str) -> Column:
    """Above 0 and finite; NaN counts as greater than infinity."""
    return (F.col(c) > 0) & (F.col(c) < float("inf"))


def priced_fills(raw: DataFrame) -> DataFrame:
    """Fills with a known side, price and size; ``tokens`` is negative for sales
    and ``date`` the day in India."""
    side = F.upper(F.trim("side"))
    local = F.col("exec_time") + F.expr("INTERVAL '05:30' HOUR TO MINUTE")
    return raw.where(side.isin("BUY", "SELL") & _usable("exec_price") & _usable("size_tokens")).select(
        "trade_id",
        F.lower("account").alias("account"),
        "coin",
        "exec_time",
        "exec_price",
        utc_day(local).alias("date"),
        F.when(side == "BUY", F.col("size_tokens")).otherwise(-F.col("size_tokens")).alias("tokens"),
        F.coalesce(nan_to_null("fee"), F.lit(0.0)).alias("fee"),
    )


def coin_days(fills: DataFrame, index: DataFrame) -> DataFrame:
    """Per coin and day with fills: the last ``price``, the day's ``regime`` and
    ``later``, all price changes after that day added up for each regime."""
    last = fills.groupBy("coin", "date").agg(F.max_by("exec_price", F.struct("exec_time", "trade_id")).alias("price"))
    last = last.join(day_labels(index), "date", "left").withColumn("regime", F.coalesce("label", F.lit(UNKNOWN)))
    # One row per coin and day: these windows are bounded by the calendar.
    days = Window.partitionBy("coin").orderBy("date")
    after = days.rowsBetween(1, Window.unboundedFollowing)
    changes = last.withColumn("change", F.col("price") - F.lag("price").over(days))
    later = [F.coalesce(F.sum(F.when(F.col("regime") == name, F.col("change"))).over(after), F.lit(0.0)) for name in NAMES]
    return changes.select("coin", "date", "price", "regime", F.array(*later).alias("later"))


def account_market_pnl(raw: DataFrame, index: DataFrame) -> DataFrame:
    """Six rows per account, one for each regime and ``Unknown``: what positions
    carried overnight gained, what the day's fills gained by the day's last
    price, fees, and the result of all three.

    Copies of a fill count once; a coin's price stays until its next fill.
    """
    fills = priced_fills(raw)
    traded = fills.dropDuplicates(["trade_id"]).groupBy("account", "coin", "date").agg(
        F.sum("tokens").alias("tokens"), F.sum(F.col("tokens") * F.col("exec_price")).alias("paid"), F.sum("fee").alias("fee")
    )
    rows = traded.join(coin_days(fills, index), ["coin", "date"])
    gained = F.col("tokens") * F.col("price") - F.col("paid")
    of_day = lambda name, value: F.sum(F.when(F.col("regime") == name, value).otherwise(0.0))
    cells = [
        F.struct(
            F.lit(name).alias("sentiment"),
            F.sum(F.col("tokens") * F.col("later")[i]).alias("carried_pnl"),
            of_day(name, gained).alias("traded_pnl"),
            of_day(name, F.col("fee")).alias("fees"),
        )
        for i, name in enumerate(NAMES)
    ]
    out = rows.groupBy("account").agg(F.array(*cells).alias("cells")).select("account", F.inline("cells"))
    return out.withColumn("market_pnl", F.col("carried_pnl") + F.col("traded_pnl") - F.col("fees"))


# Follows every position over all days on which its coin has a new price.
ACCOUNT_MARKET_PNL_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + """,
f AS (
  SELECT DISTINCT ON (trade_id) trade_id, lower(account) AS account, coin, exec_time, exec_price,
         CAST(timezone('UTC', exec_time) + INTERVAL 330 MINUTE AS DATE) AS date,
         CASE WHEN upper(trim(side)) = 'BUY' THEN size_tokens ELSE -size_tokens END AS tokens,
         CASE WHEN fee IS NULL OR isnan(fee) THEN 0 ELSE fee END AS fee
  FROM trade_fills
  WHERE upper(trim(side)) IN ('BUY', 'SELL') AND isfinite(exec_price) AND exec_price > 0 AND isfinite(size_tokens) AND size_tokens > 0),
p AS (SELECT coin, date, arg_max(exec_price, (exec_time, trade_id)) AS price FROM f GROUP BY coin, date),
c AS (SELECT p.*, price - lag(price) OVER (PARTITION BY coin ORDER BY date) AS change, coalesce(l.label, 'Unknown') AS sentiment
      FROM p LEFT JOIN day_labels l USING (date)),
t AS (SELECT account, coin, date, sum(tokens) AS tokens, sum(tokens * (price - exec_price)) AS traded, sum(fee) AS fee
      FROM f JOIN p USING (coin, date) GROUP BY account, coin, date),
d AS (
  SELECT h.account, c.sentiment, c.change, t.traded, t.fee,
         sum(t.tokens) OVER (PARTITION BY h.account, h.coin ORDER BY c.date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
  FROM (SELECT DISTINCT account, coin FROM t) h JOIN c USING (coin)
  LEFT JOIN t ON t.account = h.account AND t.coin = h.coin AND t.date = c.date),
a AS (SELECT account, sentiment, coalesce(sum(held * change), 0) AS carried, coalesce(sum(traded), 0) AS traded, coalesce(sum(fee), 0) AS fees
      FROM d GROUP BY account, sentiment)
SELECT n.account, r.sentiment, coalesce(carried, 0) AS carried_pnl, coalesce(traded, 0) AS traded_pnl, coalesce(fees, 0) AS fees,
       coalesce(carried + traded - fees, 0) AS market_pnl
FROM (SELECT DISTINCT account FROM f) n
CROSS JOIN (SELECT sentiment FROM regimes UNION ALL SELECT 'Unknown') r
LEFT JOIN a ON a.account = n.account AND a.sentiment = r.sentiment
"""
