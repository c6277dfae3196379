"""The regime results as first reported, beside those after fill corrections,
and month by month as they were known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import nan_to_null, sum_or_zero, utc_day, win_rate
from regimeflow.operators.relations import complete_regimes, ordered_small
from regimeflow.plans.dynamics import DAY_LABELS_CTE, labelled_fills
from regimeflow.plans.maintenance import CORRECTED_FILLS_CTE, fold_amendments
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL, clean_trades, realized_trades
from regimeflow.schema import REGIMES
from regimeflow.session import shared_dir

MEASURES = ["trades", "pnl", "mean", "win_rate"]


def pnl_summary(trades: DataFrame, prefix: str) -> DataFrame:
    x = F.col("net_pnl")
    values = [F.count(x), sum_or_zero(x), F.avg(x), win_rate(x)]
    return trades.groupBy("sentiment").agg(*[v.alias(f"{prefix}_{name}") for v, name in zip(values, MEASURES, strict=True)])


def corrected_fills(raw: DataFrame, index: DataFrame, amendments: DataFrame) -> DataFrame:
    """Every fill that was not cancelled, once, with its last corrections and its
    day's ``label``."""
    columns = [c for c in raw.columns if c != "trade_id"]
    fills = labelled_fills(raw, index, columns).join(fold_amendments(amendments), "trade_id", "left")
    fills = fills.where(~F.coalesce("cancelled", F.lit(False)))
    return fills.withColumns({"closed_pnl": F.coalesce("new_pnl", "closed_pnl"), "fee": F.coalesce("new_fee", "fee")})


def report_restatement(
    spark: SparkSession, tagged_realized: DataFrame, raw: DataFrame, index: DataFrame, amendments: DataFrame
) -> DataFrame:
    """Per regime, trades, total and mean net PnL and win rate: as reported from
    the log as it came, and restated from each fill counted once with all
    corrections applied. Days whose index rows disagree are not restated."""
    fills = corrected_fills(raw, index, amendments).where("label is not null")
    restated = realized_trades(clean_trades(fills, ["label"])).withColumnRenamed("label", "sentiment")
    both = pnl_summary(tagged_realized, "reported").join(pnl_summary(restated, "restated"), "sentiment", "full")
    return complete_regimes(spark, both)


REPORT_RESTATEMENT_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + "," + CORRECTED_FILLS_CTE + r""",
restated AS (
  SELECT l.label AS sentiment, c.closed_pnl - c.fee AS net_pnl
  FROM (SELECT CASE WHEN NOT isnan(closed_pnl) THEN closed_pnl END AS closed_pnl, CASE WHEN NOT isnan(fee) THEN fee END AS fee,
               CASE WHEN regexp_full_match(ts_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
                    THEN CAST(try_strptime(ts_ist, '%d-%m-%Y %H:%M') AS DATE) END AS date
        FROM corrected) c
  JOIN day_labels l USING (date) WHERE l.label IS NOT NULL AND c.closed_pnl IS DISTINCT FROM 0),
a AS (SELECT sentiment, count(net_pnl) AS n, coalesce(sum(net_pnl), 0) AS s, avg(net_pnl) AS m,
             count(*) FILTER (WHERE net_pnl > 0) / count(*) AS w FROM tagged_realized GROUP BY sentiment),
b AS (SELECT sentiment, count(net_pnl) AS n, coalesce(sum(net_pnl), 0) AS s, avg(net_pnl) AS m,
             count(*) FILTER (WHERE net_pnl > 0) / count(*) AS w FROM restated GROUP BY sentiment)
SELECT r.sentiment, a.n AS reported_trades, a.s AS reported_pnl, a.m AS reported_mean, a.w AS reported_win_rate,
       b.n AS restated_trades, b.s AS restated_pnl, b.m AS restated_mean, b.w AS restated_win_rate
FROM regimes r LEFT JOIN a USING (sentiment) LEFT JOIN b USING (sentiment) ORDER BY r.regime_order
"""


def _month(ts: str) -> Column:
    return F.trunc(utc_day(ts), "month").alias("month")


def _state(cancelled: Column, pnl: Column, fee: Column) -> Column:
    """What corrections made of a fill; NULL values are as first reported."""
    return F.struct(cancelled.alias("cancelled"), pnl.cast("double").alias("pnl"), fee.cast("double").alias("fee"))


def _uncorrected(absent: bool = False) -> Column:
    return _state(F.lit(absent), F.lit(None), F.lit(None))


def monthly_corrections(amendments: DataFrame) -> DataFrame:
    """``steps`` of each corrected fill: for every month with corrections of it,
    its state ``before`` and ``after`` them."""
    folds = fold_amendments(amendments.select("*", _month("amended_at")), "month")
    # One row per fill and month: these windows are bounded by the calendar.
    months = Window.partitionBy("trade_id").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, 0)
    latest = lambda c: F.last(c, ignorenulls=True).over(so_far)
    states = folds.select("trade_id", "month", _state(F.max("cancelled").over(so_far), latest("new_pnl"), latest("new_fee")).alias("after"))
    states = states.withColumn("before", F.coalesce(F.lag("after").over(months), _uncorrected()))
    return states.groupBy("trade_id").agg(F.collect_list(F.struct("month", "before", "after")).alias("steps"))


def _measures(state: str) -> dict[str, Column]:
    """What a fill in this state adds to the counts and the total."""
    closed = nan_to_null(F.coalesce(f"{state}.pnl", "closed_pnl"))
    net = closed - nan_to_null(F.coalesce(f"{state}.fee", "fee"))
    counted = ~F.col(f"{state}.cancelled") & ~closed.eqNullSafe(0.0)
    return {
        "counted": counted.cast("int"),
        "trades": (counted & net.isNotNull()).cast("int"),
        "wins": (counted & F.coalesce(net > 0, F.lit(False))).cast("int"),
        "pnl": F.when(counted & net.isNotNull(), net).otherwise(0.0),
    }


def monthly_report_editions(spark: SparkSession, raw: DataFrame, index: DataFrame, amendments: DataFrame) -> DataFrame:
    """The regime report as known at the end of each month (``edition``): fills
    executed by then, with the corrections made by then.

    ``new_pnl`` is what the month's own fills brought, ``revised_pnl`` what its
    corrections changed in earlier ones; ``total_pnl`` is the last edition's and
    both of these. Each fill adds a few changes, each to one month, and editions
    are running totals of those, so no fill is repeated for every later edition.
    Days whose index rows disagree are left out.
    """
    shared_dir(spark)
    fills = labelled_fills(raw, index, ["closed_pnl", "fee", "exec_time"]).withColumn("executed", _month("exec_time"))
    first = F.struct(F.col("executed").alias("month"), _uncorrected(absent=True).alias("before"), _uncorrected().alias("after"))
    fills = fills.join(monthly_corrections(amendments), "trade_id", "left")
    steps = fills.select("label", "executed", "closed_pnl", "fee", F.explode(F.concat(F.array(first), F.coalesce("steps", F.array()))).alias("step"))
    steps = steps.select("label", "executed", "closed_pnl", "fee", "step.*")
    before, after = _measures("before"), _measures("after")
    # Corrections dated before a fill's own month are known when it first appears.
    changes = steps.select("label", "executed", F.greatest("month", "executed").alias("edition"), *[(after[m] - before[m]).alias(m) for m in after])
    is_new = F.col("edition") == F.col("executed")
    part = lambda condition: F.sum(F.when(condition, F.col("pnl")).otherwise(0.0))
    cells = changes.groupBy(F.col("label").alias("sentiment"), "edition").agg(
        *[F.sum(m).alias(m) for m in ("counted", "trades", "wins")], part(is_new).alias("new_pnl"), part(~is_new).alias("revised_pnl")
    )
    cells = cells.checkpoint()  # a few rows for each month
    editions = cells.select("edition").union(amendments.select(_month("amended_at"))).distinct()
    regimes = F.inline(F.array(*[F.struct(F.lit(i).alias("regime_order"), F.lit(r).alias("sentiment")) for i, r in enumerate(REGIMES)]))
    grid = editions.select("edition", regimes).join(cells, ["edition", "sentiment"], "left")
    grid = grid.fillna(0, ["counted", "trades", "wins", "new_pnl", "revised_pnl"])
    so_far = Window.partitionBy("sentiment").orderBy("edition").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda c: F.sum(c).over(so_far)
    out = grid.select(
        "edition",
        "sentiment",
        "regime_order",
        running("trades").alias("trades"),
        F.when(running("trades") > 0, running(F.col("new_pnl") + F.col("revised_pnl"))).otherwise(0.0).alias("total_pnl"),
        F.try_divide(running("wins"), running("counted")).alias("win_rate"),
        "new_pnl",
        "revised_pnl",
    )
    return ordered_small(out, "edition", "regime_order").drop("regime_order")


# Applies the corrections known by each month's end to all fills anew.
MONTHLY_REPORT_EDITIONS_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + r""",
f AS (
  SELECT DISTINCT ON (trade_id) trade_id, closed_pnl, fee, CAST(date_trunc('month', timezone('UTC', exec_time)) AS DATE) AS month,
         CASE WHEN regexp_full_match(ts_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
              THEN CAST(try_strptime(ts_ist, '%d-%m-%Y %H:%M') AS DATE) END AS date
  FROM trade_fills),
a0 AS (SELECT DISTINCT ON (amendment_id) *, CAST(date_trunc('month', timezone('UTC', amended_at)) AS DATE) AS month FROM fill_amendments),
editions AS (SELECT month AS edition FROM f UNION SELECT month FROM a0),
fold AS (
  SELECT edition, trade_id, bool_or(action = 'cancel') AS cancelled,
         last(closed_pnl ORDER BY amended_at, amendment_id) FILTER (WHERE action = 'update' AND closed_pnl IS NOT NULL) AS new_pnl,
         last(fee ORDER BY amended_at, amendment_id) FILTER (WHERE action = 'update' AND fee IS NOT NULL) AS new_fee
  FROM a0 JOIN editions ON month <= edition GROUP BY edition, trade_id),
known AS (
  SELECT e.edition, l.label AS sentiment, f.trade_id, f.month, coalesce(o.cancelled, false) AS cancelled,
         coalesce(o.new_pnl, f.closed_pnl) AS c, coalesce(o.new_fee, f.fee) AS fee
  FROM f JOIN day_labels l ON l.date = f.date AND l.label IS NOT NULL JOIN editions e ON f.month <= e.edition
  LEFT JOIN fold o ON o.edition = e.edition AND o.trade_id = f.trade_id),
v AS (SELECT *, NOT cancelled AND c IS DISTINCT FROM 0 AS counted,
             CASE WHEN NOT cancelled AND c IS DISTINCT FROM 0 AND NOT isnan(c - fee) THEN c - fee END AS net FROM known),
w AS (SELECT *, coalesce(net, 0) - lag(coalesce(net, 0)) OVER (PARTITION BY trade_id ORDER BY edition) AS revised FROM v),
s AS (
  SELECT edition, sentiment, count(net) AS trades, sum(net) AS total, count(*) FILTER (WHERE net > 0) AS wins,
         count(*) FILTER (WHERE counted) AS counted, sum(net) FILTER (WHERE month = edition) AS new_pnl, sum(revised) AS revised
  FROM w GROUP BY edition, sentiment)
SELECT e.edition, r.sentiment, coalesce(trades, 0) AS trades, coalesce(total, 0) AS total_pnl,
       CASE WHEN counted > 0 THEN wins / counted END AS win_rate, coalesce(new_pnl, 0) AS new_pnl, coalesce(revised, 0) AS revised_pnl
FROM editions e CROSS JOIN regimes r LEFT JOIN s ON s.edition = e.edition AND s.sentiment = r.sentiment
ORDER BY e.edition, r.regime_order
"""
