"""Whether results last: traders from month to month, strategies out of sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.operators.positions import global_row_number
from regimeflow.operators.relations import ordered_small
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.plans.regimes import strategy_label
from regimeflow.schema import STRATEGIES

GROUPS = 5


def monthly_quintiles(realized: DataFrame) -> DataFrame:
    """``account, month, pnl, quintile`` for every account and month with net
    PnL; quintile 1 holds the month's best, ties go to the smaller account.

    All months are ranked by one distributed sort, so a month with very many
    accounts does not end up in one task.
    """
    known = realized.where(F.col("date").isNotNull() & F.col("net_pnl").isNotNull())
    monthly = known.groupBy("account", "month").agg(F.sum("net_pnl").alias("pnl"))
    placed = global_row_number(monthly, ["month", F.desc("pnl"), "account"])
    months = placed.groupBy("month").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    quintile = 1 + F.floor(GROUPS * (F.col("position") - F.col("first")) / F.col("n"))
    return placed.join(F.broadcast(months), "month").select("account", "month", "pnl", quintile.cast("int").alias("quintile"))


def trader_persistence(spark: SparkSession, realized: DataFrame) -> DataFrame:
    """Moves of accounts between monthly profit quintiles from one calendar month
    to the next, all 25 pairs: number, share of the moves that start in the same
    quintile, and mean PnL of the later month."""
    ranked = monthly_quintiles(realized)
    later = ranked.select(
        "account", F.add_months("month", -1).alias("month"), F.col("quintile").alias("to_quintile"), F.col("pnl").alias("next_pnl")
    )
    moves = (
        ranked.withColumnRenamed("quintile", "from_quintile")
        .join(later, ["account", "month"])
        .groupBy("from_quintile", "to_quintile")
        .agg(F.count(F.lit(1)).alias("moves"), F.avg("next_pnl").alias("next_mean_pnl"))
    )
    numbers = F.sequence(F.lit(1), F.lit(GROUPS))
    grid = spark.range(1).select(F.explode(numbers).alias("from_quintile")).select("*", F.explode(numbers).alias("to_quintile"))
    out = grid.join(F.broadcast(moves), ["from_quintile", "to_quintile"], "left").withColumn("moves", F.coalesce("moves", F.lit(0).cast("long")))
    share = F.try_divide(F.lit(100.0) * F.col("moves"), F.sum("moves").over(Window.partitionBy("from_quintile")))
    out = ordered_small(out.withColumn("share_pct", share), "from_quintile", "to_quintile")
    return out.select("from_quintile", "to_quintile", "moves", "share_pct", "next_mean_pnl")


TRADER_PERSISTENCE_SQL = CLEAN_RELATIONS_SQL + """,
monthly AS (SELECT account, month, sum(net_pnl) AS pnl FROM realized
            WHERE date IS NOT NULL AND net_pnl IS NOT NULL GROUP BY account, month),
ranked AS (SELECT *, CAST(1 + floor(5 * (row_number() OVER (PARTITION BY month ORDER BY pnl DESC, account) - 1)
                                    / count(*) OVER (PARTITION BY month)) AS INTEGER) AS q FROM monthly),
moves AS (SELECT a.q AS f, b.q AS t, b.pnl FROM ranked a JOIN ranked b
          ON a.account = b.account AND b.month = a.month + INTERVAL 1 MONTH),
grid AS (SELECT CAST(f.i AS INTEGER) AS f, CAST(t.i AS INTEGER) AS t FROM range(1, 6) f(i), range(1, 6) t(i)),
cells AS (SELECT g.f, g.t, count(m.f) AS moves, avg(m.pnl) AS next_mean_pnl
          FROM grid g LEFT JOIN moves m ON m.f = g.f AND m.t = g.t GROUP BY g.f, g.t)
SELECT f AS from_quintile, t AS to_quintile, moves,
       CASE WHEN sum(moves) OVER (PARTITION BY f) > 0 THEN 100.0 * moves / sum(moves) OVER (PARTITION BY f) END AS share_pct,
       next_mean_pnl
FROM cells ORDER BY f, t
"""


def strategy_walk_forward(tagged_realized: DataFrame) -> DataFrame:
    """For each month after the first, the strategy with the greatest mean net
    PnL over all earlier months, what it then earned, and the month's best one.

    The trades shrink to a count and a total by month and strategy; what a month
    chooses comes from the running sums of the months before it alone. Ties go to
    the strategy that is earlier in the report's order.
    """
    known = tagged_realized.select("month", strategy_label().alias("strategy"), "net_pnl").where("strategy is not null and net_pnl is not null")
    sums = [
        f(F.when(F.col("strategy") == name, F.col("net_pnl"))).alias(f"{c}{i}")
        for i, (name, _, _) in enumerate(STRATEGIES)
        for c, f in (("n", F.count), ("total", F.sum))
    ]
    # One row per month: the ordered window is bounded by the calendar.
    months = known.groupBy("month").agg(*sums)
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    def best(mean) -> F.Column:
        """Mean, rank and name of the strategy with the greatest mean."""
        of_all = [F.struct(mean(i).alias("mean"), F.lit(-i).alias("rank"), F.lit(s[0]).alias("name")) for i, s in enumerate(STRATEGIES)]
        return F.array_max(F.filter(F.array(*of_all), lambda s: s["mean"].isNotNull()))

    now = lambda i: F.try_divide(F.col(f"total{i}"), F.col(f"n{i}"))
    past = lambda i: F.try_divide(F.sum(f"total{i}").over(earlier), F.sum(f"n{i}").over(earlier))
    chosen = months.withColumns({f"now{i}": now(i) for i in range(len(STRATEGIES))} | {f"past{i}": past(i) for i in range(len(STRATEGIES))})
    chosen = chosen.withColumns({"past": best(lambda i: F.col(f"past{i}")), "best": best(lambda i: F.col(f"now{i}"))})
    month_mean = F.get(F.array(*[f"now{i}" for i in range(len(STRATEGIES))]), -F.col("past.rank"))
    return chosen.where("past is not null").orderBy("month").select(
        "month",
        F.col("past.name").alias("strategy"),
        F.col("past.mean").alias("past_mean"),
        month_mean.alias("month_mean"),
        F.col("best.name").alias("best_strategy"),
        F.col("best.mean").alias("best_mean"),
    )


STRATEGY_WALK_FORWARD_SQL = CLEAN_RELATIONS_SQL + """,
s AS (SELECT * FROM (VALUES ('Contrarian Buy (Buy in Fear)', 0, 'BUY', 'Fear'),
                            ('Trend Buy (Buy in Greed)', 1, 'BUY', 'Greed'),
                            ('Contrarian Sell (Sell in Greed)', 2, 'SELL', 'Greed'),
                            ('Trend Sell (Sell in Fear)', 3, 'SELL', 'Fear')) v(strategy, ord, side, mood)),
t AS (SELECT t.month, s.strategy, s.ord, t.net_pnl FROM tagged_realized t
      JOIN s ON t.side = s.side AND t.sentiment IN (s.mood, 'Extreme ' || s.mood) WHERE t.net_pnl IS NOT NULL),
months AS (SELECT DISTINCT month FROM t),
past AS (SELECT m.month, t.strategy, t.ord, avg(t.net_pnl) AS mean FROM months m JOIN t ON t.month < m.month GROUP BY ALL),
present AS (SELECT month, strategy, ord, avg(net_pnl) AS mean FROM t GROUP BY ALL),
chosen AS (SELECT * FROM past QUALIFY row_number() OVER (PARTITION BY month ORDER BY mean DESC, ord) = 1),
best AS (SELECT * FROM present QUALIFY row_number() OVER (PARTITION BY month ORDER BY mean DESC, ord) = 1)
SELECT c.month, c.strategy, c.mean AS past_mean, p.mean AS month_mean, b.strategy AS best_strategy, b.mean AS best_mean
FROM chosen c JOIN best b USING (month) LEFT JOIN present p ON p.month = c.month AND p.strategy = c.strategy
ORDER BY c.month
"""
