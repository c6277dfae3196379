"""Time patterns: weekday, hour, month and day views of net PnL.

The per-day and per-month relations are bounded by the calendar (a few
thousand rows at most), so their ordered windows run on small inputs after
the trades have been aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import sum_or_zero
from regimeflow.operators.relations import domain, ordered_small
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL, labelled_index
from regimeflow.schema import REGIMES, WEEKDAYS


def weekday_sentiment_pnl(spark: SparkSession, tagged_realized: DataFrame) -> DataFrame:
    """Mean net PnL for every weekday and every regime that occurs.

    A weekday/regime pair without rows reads 0 (an empty heat-map cell), a
    pair whose rows all lack net PnL reads NULL, and a weekday with no row at
    all reads NULL for every regime. The 7 x 5 grid is a literal; the
    regimes that occur are kept, so nothing is collected.

    The trades are aggregated once; the aggregate has at most 7 x 5 rows (both
    keys come from literal domains), so it is broadcast onto the grid, and
    which regimes and weekdays occur is read from the 35 grid cells.
    """
    agg = tagged_realized.groupBy("weekday", "sentiment").agg(
        F.avg("net_pnl").alias("_mean"), F.count(F.lit(1)).alias("_rows")
    )
    regimes = F.array(*[F.struct(F.lit(i).alias("regime_order"), F.lit(r).alias("sentiment")) for i, r in enumerate(REGIMES)])
    grid = domain(spark, "weekday", WEEKDAYS, "weekday_order").select("weekday", "weekday_order", F.inline(regimes))
    out = grid.join(F.broadcast(agg), ["weekday", "sentiment"], "left")
    has_rows = F.col("_rows").isNotNull()
    out = out.withColumns(
        {
            "_present": F.max(has_rows).over(Window.partitionBy("sentiment")),
            "_seen": F.max(has_rows).over(Window.partitionBy("weekday")),
        }
    ).where(F.col("_present"))
    mean = (
        F.when(~F.col("_seen"), F.lit(None).cast("double"))
        .when(~has_rows, F.lit(0.0))
        .otherwise(F.col("_mean"))
    )
    return ordered_small(out, "weekday_order", "regime_order").select("weekday", "sentiment", mean.alias("mean_pnl"))


WEEKDAY_SENTIMENT_PNL_SQL = CLEAN_RELATIONS_SQL + """,
wd AS (SELECT * FROM (VALUES ('Monday', 0), ('Tuesday', 1), ('Wednesday', 2), ('Thursday', 3), ('Friday', 4),
                             ('Saturday', 5), ('Sunday', 6)) v(weekday, weekday_order)),
agg AS (SELECT weekday, sentiment, avg(net_pnl) AS m FROM tagged_realized GROUP BY weekday, sentiment),
present AS (SELECT DISTINCT sentiment FROM tagged_realized),
seen AS (SELECT DISTINCT weekday FROM tagged_realized)
SELECT wd.weekday, r.sentiment,
       CASE WHEN seen.weekday IS NULL THEN NULL
            WHEN agg.weekday IS NULL THEN 0.0
            ELSE agg.m END AS mean_pnl
FROM wd CROSS JOIN regimes r JOIN present p ON p.sentiment = r.sentiment
LEFT JOIN seen ON seen.weekday = wd.weekday
LEFT JOIN agg ON agg.weekday = wd.weekday AND agg.sentiment = r.sentiment
ORDER BY wd.weekday_order, r.regime_order
"""


def hourly_activity(tagged_realized: DataFrame) -> DataFrame:
    """Realized trade count and mean net PnL per wall-clock hour that occurs."""
    return (
        tagged_realized.groupBy("hour")
        .agg(F.count("net_pnl").alias("trades"), F.avg("net_pnl").alias("mean_pnl"))
        .orderBy("hour")
    )


HOURLY_ACTIVITY_SQL = CLEAN_RELATIONS_SQL + """
SELECT hour, CAST(count(net_pnl) AS BIGINT) AS trades, avg(net_pnl) AS mean_pnl
FROM tagged_realized GROUP BY hour ORDER BY hour
"""


def hour_sentiment_pnl(tagged_realized: DataFrame) -> DataFrame:
    """Realized trade count and mean net PnL per hour and regime pair."""
    return tagged_realized.groupBy("hour", "sentiment").agg(
        F.count("net_pnl").alias("trades"), F.avg("net_pnl").alias("mean_pnl")
    ).orderBy("hour", "sentiment")


HOUR_SENTIMENT_PNL_SQL = CLEAN_RELATIONS_SQL + """
SELECT hour, sentiment, CAST(count(net_pnl) AS BIGINT) AS trades, avg(net_pnl) AS mean_pnl
FROM tagged_realized GROUP BY hour, sentiment ORDER BY hour, sentiment
"""


def monthly_cumulative_pnl(tagged_realized: DataFrame) -> DataFrame:
    """Net PnL per month that occurs and its running total."""
    monthly = tagged_realized.groupBy("month").agg(sum_or_zero("net_pnl").alias("total_pnl"))
    # One row per month: the ordered window sees a calendar-bounded input.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_pnl", F.sum("total_pnl").over(running)).orderBy("month")


MONTHLY_CUMULATIVE_PNL_SQL = CLEAN_RELATIONS_SQL + """,
m AS (SELECT month, coalesce(sum(net_pnl), 0) AS total_pnl FROM tagged_realized GROUP BY month)
SELECT month, total_pnl, sum(total_pnl) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pnl
FROM m ORDER BY month
"""


def daily_mean_pnl(tagged_realized: DataFrame) -> DataFrame:
    """Mean of non-NULL net PnL per trading day (the daily mean, not sum)."""
    return tagged_realized.groupBy("date").agg(F.avg("net_pnl").alias("mean_pnl"))


def daily_pnl(tagged_realized: DataFrame, index: DataFrame) -> DataFrame:
    """Daily mean net PnL beside the index value of every index row of the
    day (a day with two index rows gives two rows)."""
    return beside_index(daily_mean_pnl(tagged_realized), index)


def beside_index(daily: DataFrame, index: DataFrame) -> DataFrame:
    return daily.join(index.select("date", "fg_value"), "date").orderBy("date", "fg_value")


DAILY_PNL_CTE = """,
daily AS (SELECT d.date, d.mean_pnl, i.fg_value
          FROM (SELECT date, avg(net_pnl) AS mean_pnl FROM tagged_realized GROUP BY date) d
          JOIN clean_index i ON i.date = d.date)
"""

DAILY_PNL_SQL = CLEAN_RELATIONS_SQL + DAILY_PNL_CTE + "SELECT date, mean_pnl, fg_value FROM daily ORDER BY date, fg_value"


def monthly_coverage(trades: DataFrame, index: DataFrame) -> DataFrame:
    """Per month with trades: rows, rows whose day has no labelled index
    row, tagged rows (repeated index dates multiply) and coverage."""
    per_day = labelled_index(index).groupBy("date").agg(F.count(F.lit(1)).alias("_k"))
    rows = trades.where(F.col("month").isNotNull()).select("month", "date").join(F.broadcast(per_day), "date", "left")
    agg = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(F.col("_k").isNull()).alias("untagged"),
        F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("tagged_rows"),
    )
    return agg.withColumn(
        "coverage_pct", F.lit(100.0) * (F.col("trades") - F.col("untagged")) / F.col("trades")
    ).orderBy("month")


MONTHLY_COVERAGE_SQL = CLEAN_RELATIONS_SQL + """,
per_day AS (SELECT date, count(*) AS k FROM labelled_index GROUP BY date)
SELECT t.month, CAST(count(*) AS BIGINT) AS trades, CAST(count(*) FILTER (WHERE p.k IS NULL) AS BIGINT) AS untagged,
       CAST(coalesce(sum(p.k), 0) AS BIGINT) AS tagged_rows,
       100.0 * (count(*) - count(*) FILTER (WHERE p.k IS NULL)) / count(*) AS coverage_pct
FROM clean_trades t LEFT JOIN per_day p ON p.date = t.date
WHERE t.month IS NOT NULL GROUP BY t.month ORDER BY t.month
"""


def index_moving_average(index: DataFrame, rows: int = 30) -> DataFrame:
    """Each index row with the mean of its value and the ``rows - 1`` rows
    before it in (date, value) order; NULL until ``rows`` values exist or
    when any of them is NULL. The index is a daily series, so the ordered
    window sees a calendar-bounded input."""
    order = Window.orderBy("date", F.col("fg_value").asc_nulls_first())
    frame = order.rowsBetween(-(rows - 1), 0)
    full = (F.count(F.lit(1)).over(frame) == rows) & (F.count("fg_value").over(frame) == rows)
    return index.select(
        "date", "fg_value", F.when(full, F.avg("fg_value").over(frame)).alias("moving_avg")
    ).orderBy("date", F.col("fg_value").asc_nulls_first())


INDEX_MOVING_AVERAGE_SQL = CLEAN_RELATIONS_SQL + """
SELECT date, fg_value,
       CASE WHEN count(*) OVER w = 30 AND count(fg_value) OVER w = 30 THEN avg(fg_value) OVER w END AS moving_avg
FROM clean_index
WINDOW w AS (ORDER BY date, fg_value NULLS FIRST ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
ORDER BY date, fg_value NULLS FIRST
"""
