"""What traders do after a loss: stakes and waiting times by outcome and regime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import nan_to_null, utc_day
from regimeflow.operators.relations import ordered_small, regime_domain
from regimeflow.plans.dynamics import DAY_LABELS_CTE, labelled_fills
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.schema import OPEN_LONG, OPEN_SHORT
from regimeflow.session import shared_dir


def trading_orders(raw: DataFrame, index: DataFrame) -> DataFrame:
    """Orders of one account that close or open a position.

    ``pnl`` is the net PnL that an order's fills realized, NULL for an order
    that only opens. ``label`` is the regime on the day of its first fill.
    Orders that do neither, or whose fills name several accounts, are left out.
    """
    fills = labelled_fills(raw, index, ["order_id", "account", "direction", "size_usd", "closed_pnl", "fee", "exec_time"])
    account, closed = F.lower("account"), nan_to_null("closed_pnl")
    orders = fills.groupBy("order_id").agg(
        F.when(F.min(account) == F.max(account), F.min(account)).alias("account"),
        F.min("exec_time").alias("time"),
        F.min_by("label", F.struct("exec_time", "trade_id")).alias("label"),
        F.sum(nan_to_null("size_usd")).alias("size_usd"),
        F.sum(F.when(~closed.eqNullSafe(0.0), closed - nan_to_null("fee"))).alias("pnl"),
        F.bool_and(F.coalesce(F.col("direction").isin(OPEN_LONG, OPEN_SHORT), F.lit(False))).alias("opens"),
    )
    return orders.where("account is not null and (pnl is not null or opens)").drop("opens")


def reactions(orders: DataFrame) -> DataFrame:
    """Opening orders that directly follow a closing one of their account:
    ``label``, ``after`` (win or loss), ``minutes`` since that order, ``size_usd``
    and ``size_before``, the size of the account's opening order before.

    Orders are put in sequence within UTC days, and the last ones of each day
    are carried to the account's next day. An account with a large part of all
    orders is so spread over tasks.
    """
    place = F.struct("time", "order_id")
    # Wrapped, so that an opening order of unknown size still counts as the one before.
    opening = F.when(F.col("pnl").isNull(), F.struct("size_usd"))
    orders = orders.withColumns({"day": utc_day("time"), "own": F.struct("pnl", "time"), "opening": opening})
    in_day = Window.partitionBy("account", "day").orderBy("time", "order_id")
    rows = orders.withColumns({
        "last": F.lag("own").over(in_day),
        "last_opening": F.last("opening", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, -1)),
    })
    days = orders.groupBy("account", "day").agg(
        F.max_by("own", place).alias("own"), F.max_by("opening", F.when(F.col("opening").isNotNull(), place)).alias("opening")
    )
    by_day = Window.partitionBy("account").orderBy("day")
    carried = days.select(
        "account",
        "day",
        F.lag("own").over(by_day).alias("day_last"),
        F.last("opening", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("day_opening"),
    )
    before = F.coalesce("last", "day_last")
    found = rows.where("pnl is null").join(carried, ["account", "day"]).withColumn("before", before)
    return found.where("before.pnl is not null").select(
        "label",
        F.when(F.col("before.pnl") > 0, "win").otherwise("loss").alias("after"),
        ((F.unix_micros("time") - F.unix_micros("before.time")) / 60e6).alias("minutes"),
        "size_usd",
        F.coalesce("last_opening", "day_opening")["size_usd"].alias("size_before"),
    )


def loss_reaction_by_sentiment(spark: SparkSession, raw: DataFrame, index: DataFrame) -> DataFrame:
    """Per regime and outcome of the order before: how many opening orders
    followed, the percentage that staked more than the opening order before, and
    the mean wait. Days without one regime are left out."""
    shared_dir(spark)
    larger = F.col("size_usd") > F.col("size_before")  # NULL if either is unknown
    found = reactions(trading_orders(raw, index).checkpoint()).groupBy(F.col("label").alias("sentiment"), "after").agg(
        F.count(F.lit(1)).alias("reactions"),
        F.avg(100.0 * larger.cast("int")).alias("larger_pct"),
        F.avg("minutes").alias("mean_wait_minutes"),
    )
    grid = regime_domain(spark).withColumn("after", F.explode(F.array(F.lit("loss"), F.lit("win"))))
    out = ordered_small(grid.join(F.broadcast(found), ["sentiment", "after"], "left"), "regime_order", "after")
    count = F.coalesce("reactions", F.lit(0).cast("long")).alias("reactions")
    return out.select("sentiment", "after", count, "larger_pct", "mean_wait_minutes")


LOSS_REACTION_BY_SENTIMENT_SQL = CLEAN_RELATIONS_SQL + DAY_LABELS_CTE + r""",
f AS (
  SELECT DISTINCT ON (trade_id) trade_id, order_id, lower(account) AS account, exec_time, direction,
         CASE WHEN NOT isnan(size_usd) THEN size_usd END AS size_usd,
         CASE WHEN NOT isnan(closed_pnl) THEN closed_pnl END AS closed_pnl, CASE WHEN NOT isnan(fee) THEN fee END AS fee,
         CASE WHEN regexp_full_match(ts_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
              THEN CAST(try_strptime(ts_ist, '%d-%m-%Y %H:%M') AS DATE) END AS date
  FROM trade_fills),
o AS (
  SELECT order_id, min(account) AS account, min(exec_time) AS time, sum(size_usd) AS size_usd,
         arg_min_null(date, (exec_time, trade_id)) AS date,
         sum(closed_pnl - fee) FILTER (WHERE closed_pnl IS DISTINCT FROM 0) AS pnl,
         bool_and(coalesce(direction IN ('Open Long', 'Open Short'), false)) AS opens
  FROM f GROUP BY order_id HAVING count(DISTINCT account) = 1),
s AS (
  SELECT *, lag(pnl) OVER w AS pnl_before, lag(time) OVER w AS time_before
  FROM o WHERE pnl IS NOT NULL OR opens WINDOW w AS (PARTITION BY account ORDER BY time, order_id)),
e AS (SELECT *, lag(size_usd) OVER (PARTITION BY account ORDER BY time, order_id) AS size_before FROM s WHERE pnl IS NULL),
a AS (
  SELECT l.label AS sentiment, CASE WHEN pnl_before > 0 THEN 'win' ELSE 'loss' END AS after, count(*) AS reactions,
         100.0 * avg(CAST(size_usd > size_before AS INTEGER)) AS larger_pct, avg(epoch(time - time_before) / 60) AS mean_wait_minutes
  FROM e JOIN day_labels l USING (date) WHERE pnl_before IS NOT NULL AND l.label IS NOT NULL GROUP BY ALL)
SELECT r.sentiment, x.after, coalesce(reactions, 0) AS reactions, larger_pct, mean_wait_minutes
FROM regimes r CROSS JOIN (VALUES ('loss'), ('win')) x(after) LEFT JOIN a ON a.sentiment = r.sentiment AND a.after = x.after
ORDER BY r.regime_order, x.after
"""
