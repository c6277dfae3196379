"""Order roll-ups, per-coin daily prices and the as-of tag join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import nan_to_null, utc_day
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL, TRADE_COLUMNS, labelled_index


def _vwap() -> F.Column:
    notional = F.sum(F.col("exec_price") * F.col("size_tokens"))
    tokens = F.sum("size_tokens")
    return F.when(tokens != 0, notional / tokens)


def order_fill_summary(raw: DataFrame) -> DataFrame:
    """One row per order from its distinct fills: account (lower case, NULL
    when the fills disagree), coin (NULL when they disagree), fill count,
    sizes, VWAP and time span.

    Copies of a fill are removed first (they share the fill's order), then
    the fills are rolled up. Both steps aggregate partially before their
    shuffle, so an order or account holding a large share of all fills never
    concentrates raw rows in one task.
    """
    fills = raw.dropDuplicates(["order_id", "trade_id"])
    acct = F.lower("account")
    return fills.groupBy("order_id").agg(
        F.when(F.min(acct) == F.max(acct), F.min(acct)).alias("account"),
        F.when(F.min("coin") == F.max("coin"), F.min("coin")).alias("coin"),
        F.count(F.lit(1)).alias("fills"),
        F.sum(nan_to_null("size_tokens")).alias("size_tokens"),
        F.sum(nan_to_null("size_usd")).alias("size_usd"),
        _vwap().alias("vwap"),
        F.min("exec_time").alias("first_exec_time"),
        F.max("exec_time").alias("last_exec_time"),
    )


ORDER_FILL_SUMMARY_SQL = """
WITH fills AS (SELECT DISTINCT ON (trade_id) * FROM trade_fills)
SELECT order_id,
       CASE WHEN count(DISTINCT lower(account)) = 1 THEN min(lower(account)) END AS account,
       CASE WHEN count(DISTINCT coin) = 1 THEN min(coin) END AS coin,
       CAST(count(*) AS BIGINT) AS fills,
       sum(CASE WHEN NOT isnan(size_tokens) THEN size_tokens END) AS size_tokens,
       sum(CASE WHEN NOT isnan(size_usd) THEN size_usd END) AS size_usd,
       CASE WHEN sum(size_tokens) <> 0 THEN sum(exec_price * size_tokens) / sum(size_tokens) END AS vwap,
       min(exec_time) AS first_exec_time, max(exec_time) AS last_exec_time
FROM fills GROUP BY order_id
"""


def coin_daily_vwap(raw: DataFrame) -> DataFrame:
    """Fills, USD volume and VWAP per coin and UTC day of execution."""
    return (
        raw.where(F.col("coin").isNotNull())
        .groupBy("coin", utc_day("exec_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("fills"),
            F.coalesce(F.sum(nan_to_null("size_usd")), F.lit(0.0)).alias("volume_usd"),
            _vwap().alias("vwap"),
        )
    )


COIN_DAILY_VWAP_SQL = """
SELECT coin, CAST(timezone('UTC', exec_time) AS DATE) AS day, CAST(count(*) AS BIGINT) AS fills,
       coalesce(sum(CASE WHEN NOT isnan(size_usd) THEN size_usd END), 0) AS volume_usd,
       CASE WHEN sum(size_tokens) <> 0 THEN sum(exec_price * size_tokens) / sum(size_tokens) END AS vwap
FROM trade_fills WHERE coin IS NOT NULL GROUP BY ALL
"""


def asof_tag_trades(trades: DataFrame, index: DataFrame) -> DataFrame:
    """Trades tagged with the latest labelled index day on or before their
    day, carrying values over gaps (every row of that day pairs).

    The as-of day is resolved once per calendar day, not per trade: the
    distinct trade days and labelled index days form a small relation
    (bounded by the calendar), a running maximum over it gives each day's
    as-of day, and two joins then tag the trades.
    """
    labelled = labelled_index(index)
    trade_days = trades.where(F.col("date").isNotNull()).select("date").distinct()
    index_days = labelled.select("date").distinct().withColumn("_labelled", F.col("date"))
    days = trade_days.join(index_days, "date", "full")
    up_to = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    mapping = days.select("date", F.max("_labelled").over(up_to).alias("index_date")).where(
        F.col("index_date").isNotNull()
    )
    rows = labelled.select(F.col("date").alias("index_date"), "fg_value", "sentiment")
    tagged = trades.join(mapping, "date").join(rows, "index_date")
    return tagged.select(
        *TRADE_COLUMNS, "index_date", "fg_value", "sentiment",
        F.datediff("date", "index_date").alias("lag_days"),
    )


ASOF_TAG_TRADES_SQL = CLEAN_RELATIONS_SQL + """,
days AS (SELECT DISTINCT date AS index_date FROM labelled_index),
as_of AS (SELECT t.*, d.index_date FROM clean_trades t ASOF JOIN days d ON t.date >= d.index_date)
SELECT a.account, a.coin, a.size_usd, a.side, a.ts, a.direction, a.closed_pnl, a.fee, a.date, a.net_pnl, a.hour,
       a.weekday, a.month, a.is_long, a.is_close, a.index_date, i.fg_value, i.sentiment,
       CAST(a.date - a.index_date AS INTEGER) AS lag_days
FROM as_of a JOIN labelled_index i ON i.date = a.index_date
"""
