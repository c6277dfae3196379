"""Cleaning and tagging: the inputs of every analysis.

* ``clean_index``      one row per index row: ``date, fg_value, sentiment``
* ``clean_trades``     the used trade columns plus the derived wall-clock day,
                       net PnL, hour, weekday, month and direction flags
* ``realized_trades``  trades whose gross closed PnL is not 0
* ``tag_trades``       trades joined to the index by calendar day; trades
                       without a regime are dropped

The index is a daily series (a few thousand rows that grow with the calendar,
not with the trades), so the planner broadcasts it to the tag join and the
trades are never shuffled for tagging.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.functions.columns import (
    contains_flag,
    nan_to_null,
    parse_day_first_wallclock,
    startswith_flag,
)
from regimeflow.schema import REGIMES
from regimeflow.sources import tables

TRADE_COLUMNS = [
    "account", "coin", "size_usd", "side", "ts", "direction", "closed_pnl", "fee",
    "date", "net_pnl", "hour", "weekday", "month", "is_long", "is_close",
]
TAGGED_COLUMNS = TRADE_COLUMNS + ["fg_value", "sentiment"]


def clean_index(raw: DataFrame) -> DataFrame:
    """``date, fg_value, sentiment`` per raw index row, sorted by date.

    An index_date that is not an ISO ``yyyy-MM-dd`` date fails the job; a
    classification outside the five regimes (other case, extra spaces,
    NULL) becomes a NULL sentiment. Repeated dates and rows are kept.
    """
    parsed = F.try_to_date(F.col("index_date"), "yyyy-MM-dd")
    date = F.when(
        F.col("index_date").isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable index_date: "), F.col("index_date"))),
    ).otherwise(parsed)
    sentiment = F.when(F.col("classification").isin(REGIMES), F.col("classification"))
    return raw.select(
        date.cast("date").alias("date"),
        F.col("fg_value").cast("int").alias("fg_value"),
        sentiment.alias("sentiment"),
    )


def sorted_index(index: DataFrame) -> DataFrame:
    return index.orderBy("date", F.col("fg_value").asc_nulls_first())


def clean_trades(raw: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The trade columns the analyses use, with derived fields.

    ``ts`` is the India wall clock parsed as written (no time zone applied);
    ``date``, ``hour``, ``weekday`` and ``month`` derive from it and are NULL
    when it does not parse. NaN amounts become NULL. ``net_pnl`` is the
    closed PnL after the fill's own fee. ``extra`` columns of the input are kept.
    """
    ts = parse_day_first_wallclock("ts_ist")
    base = raw.select(
        "account",
        "coin",
        nan_to_null("size_usd").alias("size_usd"),
        "side",
        ts.alias("ts"),
        "direction",
        nan_to_null("closed_pnl").alias("closed_pnl"),
        nan_to_null("fee").alias("fee"),
        *(extra or []),
    )
    return base.select(
        "*",
        F.to_date("ts").alias("date"),
        (F.col("closed_pnl") - F.col("fee")).alias("net_pnl"),
        F.hour("ts").cast("int").alias("hour"),
        F.date_format("ts", "EEEE").alias("weekday"),
        F.trunc(F.to_date("ts"), "month").alias("month"),
        contains_flag("direction", "Long").alias("is_long"),
        startswith_flag("direction", "Close").alias("is_close"),
    )


def realized_trades(trades: DataFrame) -> DataFrame:
    """Trades whose gross closed PnL is not 0; a NULL closed PnL is kept."""
    return trades.where(~F.col("closed_pnl").eqNullSafe(F.lit(0.0)))


def labelled_index(index: DataFrame) -> DataFrame:
    return index.where(F.col("sentiment").isNotNull()).select("date", "fg_value", "sentiment")


def tag_trades(trades: DataFrame, index: DataFrame, broadcast_index: bool = True) -> DataFrame:
    """Trades paired with every labelled index row of the same day.

    A day with two labelled rows yields the trade twice; a trade whose day
    has no labelled row (or whose date is NULL) is dropped. Nothing carries
    over a gap in the index.
    """
    side = labelled_index(index)
    if broadcast_index:
        side = F.broadcast(side)
    return trades.join(side, "date", "inner").select(TAGGED_COLUMNS)


@dataclass
class Prepared:
    """The cleaned and tagged relations of one pair of inputs (all lazy)."""

    index: DataFrame
    trades: DataFrame
    realized: DataFrame
    tagged: DataFrame
    tagged_realized: DataFrame


def prepare(index_raw: DataFrame, trades_raw: DataFrame) -> Prepared:
    """The cleaned, realized and tagged relations of one pair of raw tables.

    The tag join is left to the planner's size check: the index side is
    measured against ``spark.sql.autoBroadcastJoinThreshold`` and broadcast
    when below it (a daily index is a few hundred kilobytes), and above it
    the planner falls back to a sort-merge join with adaptive skew handling.
    Counting the index first would cost a job in every query for the same
    decision.
    """
    trades = clean_trades(trades_raw)
    realized = realized_trades(trades)
    index = clean_index(index_raw)
    return Prepared(
        index=index,
        trades=trades,
        realized=realized,
        tagged=tag_trades(trades, index, broadcast_index=False),
        tagged_realized=tag_trades(realized, index, broadcast_index=False),
    )


def load(spark: SparkSession, data_dir: str) -> Prepared:
    """Read the raw tables under ``data_dir`` and prepare them."""
    return prepare(tables.read_fear_greed(spark, data_dir), tables.read_trade_fills(spark, data_dir))


# Reference SQL (DuckDB) for the cleaned relations, over the raw tables
# registered as views under their own names. Each analysis's reference SQL
# starts with these common table expressions.
CLEAN_RELATIONS_SQL = r"""
WITH clean_index AS (
  SELECT CAST(strptime(index_date, '%Y-%m-%d') AS DATE) AS date,
         fg_value,
         CASE WHEN classification IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed')
              THEN classification END AS sentiment
  FROM fear_greed_daily
),
trades_parsed AS (
  SELECT account, coin,
         CASE WHEN NOT isnan(size_usd) THEN size_usd END AS size_usd,
         side,
         CASE WHEN regexp_full_match(ts_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
              THEN try_strptime(ts_ist, '%d-%m-%Y %H:%M') END AS ts,
         direction,
         CASE WHEN NOT isnan(closed_pnl) THEN closed_pnl END AS closed_pnl,
         CASE WHEN NOT isnan(fee) THEN fee END AS fee
  FROM trade_fills
),
clean_trades AS (
  SELECT account, coin, size_usd, side, ts, direction, closed_pnl, fee,
         CAST(ts AS DATE) AS date,
         closed_pnl - fee AS net_pnl,
         CAST(hour(ts) AS INTEGER) AS hour,
         dayname(ts) AS weekday,
         CAST(date_trunc('month', ts) AS DATE) AS month,
         coalesce(contains(direction, 'Long'), false) AS is_long,
         coalesce(starts_with(direction, 'Close'), false) AS is_close
  FROM trades_parsed
),
realized AS (
  SELECT * FROM clean_trades WHERE closed_pnl IS DISTINCT FROM 0
),
labelled_index AS (
  SELECT date, fg_value, sentiment FROM clean_index WHERE sentiment IS NOT NULL
),
tagged AS (
  SELECT t.*, i.fg_value, i.sentiment FROM clean_trades t JOIN labelled_index i ON t.date = i.date
),
tagged_realized AS (
  SELECT t.*, i.fg_value, i.sentiment FROM realized t JOIN labelled_index i ON t.date = i.date
),
regimes AS (
  SELECT * FROM (VALUES ('Extreme Fear', 0), ('Fear', 1), ('Neutral', 2), ('Greed', 3),
                        ('Extreme Greed', 4)) v(sentiment, regime_order)
)
"""

CLEAN_INDEX_SQL = CLEAN_RELATIONS_SQL + "SELECT date, fg_value, sentiment FROM clean_index ORDER BY date"

CLEAN_TRADES_SQL = CLEAN_RELATIONS_SQL + "SELECT * FROM clean_trades"

REALIZED_TRADES_SQL = CLEAN_RELATIONS_SQL + "SELECT * FROM realized"

TAGGED_REALIZED_TRADES_SQL = CLEAN_RELATIONS_SQL + "SELECT * FROM tagged_realized"
