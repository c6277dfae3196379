"""Bursts of trading: whether accounts trade longer at a stretch in fear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import nan_to_null, utc_day
from regimeflow.operators.relations import complete_regimes
from regimeflow.plans.dynamics import DAY_LABELS_CTE, labelled_fills
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL

GAP_MINUTES = 30


def _bursts(rows: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """``rows`` (stretches with ``start`` and ``end``) of the same keys joined
    where the next starts less than the gap after the end of the one before."""
    order = Window.partitionBy(*keys).orderBy("start", "first")
    minutes = (F.unix_micros("start") - F.unix_micros(F.lag("end").over(order))) / 60e6
    new = F.coalesce(minutes >= gap_minutes, F.lit(True)).cast("int")
    numbered = rows.withColumn("new", new).withColumn("burst", F.sum("new").over(order))
    return numbered.groupBy(*keys, "burst").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("fills").alias("fills"),
        F.sum("pnl").alias("pnl"),
        F.min(F.struct("first", "label")).alias("f"),
    ).select(*keys, "start", "end", "fills", "pnl", "f.first", "f.label")


def trading_sessions(raw: DataFrame, index: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions of each account: ``start``, ``end``, ``fills``, summed net ``pnl``
    and the ``label`` of the first fill's day.

    A session ends where an account, whatever the case of its letters, makes no
    fill for ``gap_minutes`` or more. Fills are joined within UTC days first, so
    that an account with a large part of all fills is spread over tasks, and the
    sessions of the days after that.
    """
    fills = labelled_fills(raw, index, ["account", "exec_time", "closed_pnl", "fee"])
    pnl = F.coalesce(nan_to_null("closed_pnl") - nan_to_null("fee"), F.lit(0.0))
    single = fills.select(
        F.lower("account").alias("account"),
        utc_day("exec_time").alias("day"),
        F.col("exec_time").alias("start"),
        F.col("exec_time").alias("end"),
        F.struct("exec_time", "trade_id").alias("first"),
        F.lit(1).alias("fills"),
        pnl.alias("pnl"),
        "label",
    )
    return _bursts(_bursts(single, ["account", "day"], gap_minutes), ["account"], gap_minutes)


def trading_sessions_by_sentiment(spark: SparkSession, raw: DataFrame, index: DataFrame) -> DataFrame:
    """Number, length and net PnL of sessions by the regime in which they start."""
    minutes = (F.unix_micros("end") - F.unix_micros("start")) / 60e6
    sessions = trading_sessions(raw, index).where("label is not null").groupBy(F.col("label").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("fills").alias("mean_fills"),
        F.avg(minutes).alias("mean_minutes"),
        F.max(minutes).alias("max_minutes"),
        F.avg("pnl").alias("mean_pnl"),
    )
    return complete_regimes(spark, sessions, {"sessions": F.lit(0).cast("long")})


TRADING_SESSIONS_BY_SENTIMENT_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + r""",
once AS (SELECT DISTINCT ON (trade_id) * FROM trade_fills),
f AS (
  SELECT lower(account) AS account, exec_time, trade_id,
         coalesce(CASE WHEN NOT isnan(closed_pnl) THEN closed_pnl END - CASE WHEN NOT isnan(fee) THEN fee END, 0) AS pnl,
         CASE WHEN regexp_full_match(ts_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
              THEN CAST(try_strptime(ts_ist, '%d-%m-%Y %H:%M') AS DATE) END AS date
  FROM once),
b AS (SELECT *, CASE WHEN exec_time - lag(exec_time) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
      FROM f WINDOW w AS (PARTITION BY account ORDER BY exec_time, trade_id)),
n AS (SELECT *, sum(new) OVER (PARTITION BY account ORDER BY exec_time, trade_id) AS session FROM b),
s AS (SELECT account, session, count(*) AS fills, epoch(max(exec_time) - min(exec_time)) / 60 AS minutes, sum(pnl) AS pnl,
             first(date ORDER BY exec_time, trade_id) AS date FROM n GROUP BY account, session),
a AS (SELECT l.label AS sentiment, count(*) AS sessions, avg(fills) AS mean_fills, avg(minutes) AS mean_minutes,
             max(minutes) AS max_minutes, avg(pnl) AS mean_pnl
      FROM s JOIN day_labels l USING (date) WHERE l.label IS NOT NULL GROUP BY l.label)
SELECT r.sentiment, coalesce(sessions, 0) AS sessions, mean_fills, mean_minutes, max_minutes, mean_pnl
FROM regimes r LEFT JOIN a USING (sentiment) ORDER BY r.regime_order
"""
