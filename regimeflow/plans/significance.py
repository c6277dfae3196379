"""Significance tests, trend line and resampling.

The ANOVA reduces trades to (count, mean, population variance) per regime
with one grouped aggregate; the correlations run over days, a relation
bounded by the calendar. p-values are Spark expressions
(``regimeflow.functions.stats``), so no row ever reaches Python.

The two resampling analyses draw all B replicates for a task's rows at once
with NumPy inside ``mapInPandas`` and emit only per-(replicate, group)
partial sums: the work grows linearly with B and the input, no replicated
row is ever materialized, and the shuffle carries B x groups rows per task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.stats import f_test_p_four_groups, significant, t_test_p_from_r
from regimeflow.operators.relations import domain, ordered_small
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.plans.regimes import strategy_label
from regimeflow.plans.temporal import DAILY_PNL_CTE, daily_mean_pnl, daily_pnl
from regimeflow.schema import ALPHA, REGIMES, STRATEGIES

ANOVA_TEST = "ANOVA (PnL ~ Sentiment)"
PEARSON_TEST = "Pearson r (FG vs daily PnL)"
SPEARMAN_TEST = "Spearman rho (FG vs daily PnL)"


def pearson(x: str, y: str) -> F.Column:
    """Aggregate: sample Pearson correlation; NULL when a side is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def regime_moments(tagged_realized: DataFrame) -> DataFrame:
    return (
        tagged_realized.where(F.col("net_pnl").isNotNull())
        .groupBy("sentiment")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("net_pnl").alias("mean"), F.var_pop("net_pnl").alias("var"))
    )


def anova(g: DataFrame) -> DataFrame:
    """One row ``statistic, p_value`` of the one-way, equal-variance ANOVA
    of net PnL across the five regimes, from their moments; NULL unless all
    five occur."""
    everything = Window.partitionBy()  # five rows at most
    g = g.withColumn("_N", F.sum("n").over(everything)).withColumn(
        "_grand", F.sum(F.col("n") * F.col("mean")).over(everything) / F.col("_N")
    )
    tot = g.agg(
        F.count(F.lit(1)).alias("k"),
        F.first("_N").alias("N"),
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ssb"),
        F.sum(F.col("n") * F.col("var")).alias("ssw"),
    )
    k = len(REGIMES)
    d = F.col("N") - k
    ok = (F.col("k") == k) & (F.col("N") > k) & (F.col("ssw") > 0)
    f = F.when(ok, (F.col("ssb") / (k - 1)) / (F.col("ssw") / d))
    return tot.select(f.alias("statistic"), F.when(ok, f_test_p_four_groups(f, d.cast("double"))).alias("p_value"))


def _complete_pairs(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("fg_value").isNotNull() & F.col("mean_pnl").isNotNull()).select(
        F.col("fg_value").cast("double").alias("x"), F.col("mean_pnl").alias("y")
    )


def correlation_test(pairs: DataFrame) -> DataFrame:
    """One row ``statistic, p_value, n`` of the Pearson correlation of x, y."""
    agg = pairs.agg(F.count(F.lit(1)).alias("n"), pearson("x", "y").alias("_r"))
    r = F.when(F.col("n") >= 3, F.col("_r"))
    return agg.select(r.alias("statistic"), t_test_p_from_r(r, F.col("n")).alias("p_value"), "n")


def average_ranks(pairs: DataFrame) -> DataFrame:
    """x and y replaced by their average ranks (ties share the mean rank).
    The input has one row per day, so the ordered windows are small."""
    out = pairs
    for c in ("x", "y"):
        out = out.withColumn(
            c,
            F.rank().over(Window.orderBy(c)).cast("double")
            + (F.count(F.lit(1)).over(Window.partitionBy(c)) - 1) / 2.0,
        )
    return out


def statistical_tests(tagged_realized: DataFrame, index: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """ANOVA over trades, Pearson and Spearman over days (daily mean net PnL
    against the index value)."""
    pairs = _complete_pairs(daily_pnl(tagged_realized, index))
    rows = [
        anova(regime_moments(tagged_realized)).select(F.lit(ANOVA_TEST).alias("test"), "statistic", "p_value"),
        correlation_test(pairs).select(F.lit(PEARSON_TEST).alias("test"), "statistic", "p_value"),
        correlation_test(average_ranks(pairs)).select(F.lit(SPEARMAN_TEST).alias("test"), "statistic", "p_value"),
    ]
    out = rows[0].unionByName(rows[1]).unionByName(rows[2])
    return out.withColumn("significant", significant(F.col("p_value"), alpha))


def headline_tests(moments: DataFrame, daily: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """The ANOVA and Pearson rows of ``statistical_tests`` (what the findings
    read), from the regimes' moments and the daily PnL beside the index."""
    out = anova(moments).select(F.lit(ANOVA_TEST).alias("test"), "statistic", "p_value").unionByName(
        correlation_test(_complete_pairs(daily)).select(F.lit(PEARSON_TEST).alias("test"), "statistic", "p_value")
    )
    return out.withColumn("significant", significant(F.col("p_value"), alpha))


def pnl_trend_line(tagged_realized: DataFrame, index: DataFrame, points: int = 100) -> DataFrame:
    """Least-squares line of daily mean PnL on the index value, sampled at
    evenly spaced points across the observed index range."""
    pairs = _complete_pairs(daily_pnl(tagged_realized, index))
    fit = pairs.agg(
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.min("x").alias("_lo"),
        F.max("x").alias("_hi"),
        F.count_distinct("x").alias("_distinct"),
    )
    ok = F.col("_distinct") >= 2
    grid = fit.select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / float(points - 1)
    slope, intercept = F.when(ok, F.col("_slope")), F.when(ok, F.col("_intercept"))
    return grid.select(
        F.col("point").cast("int").alias("point"),
        F.when(ok, x).alias("fg_value"),
        F.when(ok, F.col("_intercept") + F.col("_slope") * x).alias("fitted_pnl"),
        slope.alias("slope"),
        intercept.alias("intercept"),
    ).orderBy("point")


PNL_TREND_LINE_SQL = CLEAN_RELATIONS_SQL + DAILY_PNL_CTE + """,
pairs AS (SELECT CAST(fg_value AS DOUBLE) AS x, mean_pnl AS y FROM daily WHERE fg_value IS NOT NULL AND mean_pnl IS NOT NULL),
fit AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS lo, max(x) AS hi,
               count(DISTINCT x) AS nd FROM pairs)
SELECT CAST(p.point AS INTEGER) AS point,
       CASE WHEN nd >= 2 THEN lo + p.point * (hi - lo) / 99 END AS fg_value,
       CASE WHEN nd >= 2 THEN intercept + slope * (lo + p.point * (hi - lo) / 99) END AS fitted_pnl,
       CASE WHEN nd >= 2 THEN slope END AS slope,
       CASE WHEN nd >= 2 THEN intercept END AS intercept
FROM fit, range(100) p(point) ORDER BY point
"""


def lagged_sentiment_correlation(tagged_realized: DataFrame, index: DataFrame, max_lag: int = 7) -> DataFrame:
    """Correlation of daily mean net PnL with the index value L calendar
    days earlier, for L = 0..max_lag (every index row of that day pairs)."""
    daily = daily_mean_pnl(tagged_realized).where(F.col("mean_pnl").isNotNull())
    lagged = daily.select("date", "mean_pnl", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"))
    lagged = lagged.withColumn("_idx_date", F.date_sub("date", F.col("lag_days")))
    idx = index.where(F.col("fg_value").isNotNull()).select(F.col("date").alias("_idx_date"), "fg_value")
    pairs = lagged.join(idx, "_idx_date").select(
        "lag_days", F.col("fg_value").cast("double").alias("x"), F.col("mean_pnl").alias("y")
    )
    agg = pairs.groupBy("lag_days").agg(F.count(F.lit(1)).alias("n"), pearson("x", "y").alias("_r"))
    lags = pairs.sparkSession.range(max_lag + 1).select(F.col("id").cast("int").alias("lag_days"))
    out = lags.join(agg, "lag_days", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))
    r = F.when(F.col("n") >= 3, F.col("_r"))
    return out.select(
        "lag_days", "n", r.alias("pearson_r"), t_test_p_from_r(r, F.col("n")).alias("p_value")
    ).orderBy("lag_days")


def _label_sums(replicates: int, probs: list[float], seed: int):
    """Per Arrow batch: redraw a label for every value in every replicate
    and return the per (replicate, label) count and sum. The random
    generator is seeded by the job seed, the task's partition and the batch.
    The closure uses only NumPy and pandas, so executors need not import
    this package."""
    k = len(probs)
    p = np.asarray(probs, dtype=float)

    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        for i, pdf in enumerate(batches):
            v = pdf["v"].to_numpy(dtype=float)
            if len(v) == 0:
                continue
            rng = np.random.default_rng([seed, part, i])
            labels = rng.choice(k, size=(replicates, len(v)), p=p)
            keys = (np.arange(replicates)[:, None] * k + labels).ravel()
            counts = np.bincount(keys, minlength=replicates * k)
            sums = np.bincount(keys, weights=np.tile(v, replicates), minlength=replicates * k)
            yield pd.DataFrame(
                {
                    "b": np.repeat(np.arange(replicates), k),
                    "label": np.tile(np.arange(k), replicates),
                    "n": counts.astype("int64"),
                    "s": sums,
                }
            )

    return run


def permutation_anova(
    spark: SparkSession, tagged_realized: DataFrame, permutations: int = 200, seed: int = 7
) -> DataFrame:
    """Randomization p-value of the regime effect on net PnL.

    In each of B replicates every value gets a regime label drawn
    independently with the observed regime shares, and the replicate's ANOVA
    F is compared with the observed one: ``p = (1 + #{F_b >= F}) / (B + 1)``.
    The total sum of squares does not change when labels move, so a
    replicate needs only per-label counts and sums: each task draws all
    replicates for its rows in NumPy and emits B x 5 partial sums, which
    Spark adds up. A fixed seed repeats for a fixed partitioning.
    """
    values = tagged_realized.where(F.col("net_pnl").isNotNull()).select(F.col("net_pnl").alias("v"))
    moments = regime_moments(tagged_realized)
    sizes = {r["sentiment"]: r["n"] for r in moments.select("sentiment", "n").collect()}
    observed = anova(moments).first()
    schema = "test string, f_statistic double, permutations bigint, exceed bigint, p_value double, p_value_normal double"
    n_all = sum(sizes.values())
    if observed["statistic"] is None or not n_all:
        return spark.createDataFrame([(ANOVA_TEST, None, 0, 0, None, observed["p_value"])], schema)
    # Observed totals: the five regime sizes and the sums over all values.
    probs = [sizes[r] / n_all for r in REGIMES]
    tot = values.agg(F.sum("v").alias("S"), F.sum(F.col("v") * F.col("v")).alias("SS")).first()
    s_all, ss_all = float(tot["S"]), float(tot["SS"])
    k = len(REGIMES)
    sst = ss_all - s_all * s_all / n_all
    sums = values.mapInPandas(_label_sums(permutations, probs, seed), "b long, label long, n long, s double")
    per_label = sums.groupBy("b", "label").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    per_rep = per_label.groupBy("b").agg(
        F.sum(F.when(F.col("n") > 0, F.col("s") * F.col("s") / F.col("n"))).alias("_between")
    )
    ssb = F.col("_between") - F.lit(s_all * s_all / n_all)
    f_b = (ssb / (k - 1)) / ((F.lit(sst) - ssb) / F.lit(float(n_all - k)))
    out = per_rep.agg(
        F.count(F.lit(1)).alias("permutations"),
        F.count_if(f_b >= F.lit(observed["statistic"])).alias("exceed"),
    )
    return out.select(
        F.lit(ANOVA_TEST).alias("test"),
        F.lit(observed["statistic"]).alias("f_statistic"),
        "permutations",
        "exceed",
        ((F.col("exceed") + 1) / (F.col("permutations") + 1)).alias("p_value"),
        F.lit(observed["p_value"]).cast("double").alias("p_value_normal"),
    )


def _weighted_sums(replicates: int, seed: int):
    """Per Arrow batch and strategy: Poisson(1) weights for every row in
    every replicate, returned as the replicate's weight and weighted sum."""

    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx is not None else 0
        for i, pdf in enumerate(batches):
            rng = np.random.default_rng([seed, part, i])
            out = []
            for name, rows in pdf.groupby("strategy", sort=True):
                v = rows["v"].to_numpy(dtype=float)
                w = rng.poisson(1.0, size=(replicates, len(v)))
                out.append(pd.DataFrame({
                    "strategy": name,
                    "b": np.arange(replicates),
                    "sw": w.sum(axis=1).astype(float),
                    "swv": w @ v,
                }))
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


def bootstrap_strategy_interval(
    spark: SparkSession,
    tagged_realized: DataFrame,
    replicates: int = 200,
    confidence: float = 0.95,
    seed: int = 11,
) -> DataFrame:
    """Percentile bootstrap intervals of each strategy's mean net PnL.

    Uses the Poisson bootstrap: in each replicate every trade is weighted by
    an independent Poisson(1) count, which resamples with replacement
    without collecting or sorting the trades. Each task draws the weights
    of all replicates for its rows in NumPy and emits one weighted sum per
    (strategy, replicate); Spark adds them up and takes the percentiles of
    the B replicate means.
    """
    rows = tagged_realized.select(strategy_label().alias("strategy"), F.col("net_pnl").alias("v")).where(
        F.col("strategy").isNotNull() & F.col("v").isNotNull()
    )
    point = rows.groupBy("strategy").agg(F.avg("v").alias("avg_net_pnl"), F.count(F.lit(1)).alias("trades"))
    sums = rows.mapInPandas(_weighted_sums(replicates, seed), "strategy string, b long, sw double, swv double")
    means = sums.groupBy("strategy", "b").agg(F.try_divide(F.sum("swv"), F.sum("sw")).alias("m"))
    tail = (1.0 - confidence) / 2.0
    ci = means.where(F.col("m").isNotNull()).groupBy("strategy").agg(
        F.percentile("m", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("_ci"),
        F.count(F.lit(1)).alias("replicates"),
    )
    names = domain(spark, "strategy", [s[0] for s in STRATEGIES], "strategy_order")
    out = ordered_small(names.join(point, "strategy", "left").join(ci, "strategy", "left"), "strategy_order")
    return out.select(
        "strategy",
        F.coalesce("trades", F.lit(0).cast("long")).alias("trades"),
        "avg_net_pnl",
        F.col("_ci")[0].alias("ci_lo"),
        F.col("_ci")[1].alias("ci_hi"),
        F.coalesce("replicates", F.lit(0).cast("long")).alias("replicates"),
        F.lit(confidence).alias("confidence"),
    )


def t_test_p_sql(source: str, key: str) -> str:
    """DuckDB text: ``source`` (a relation with ``key``, ``n``, ``r``) plus the
    two-sided t-test p-value of r, summing the same finite series with
    ``lgamma`` for the term ratios."""
    a = "least(abs(s.r), 1.0)"
    return f"""
SELECT s.*, CASE WHEN s.n >= 3 AND s.r IS NOT NULL THEN greatest(0.0, least(1.0,
         CASE WHEN (s.n - 2) % 2 = 0 THEN 1 - {a} * coalesce(z.z, 0)
              ELSE 1 - 2 / pi() * (asin({a}) + {a} * sqrt(1 - {a} * {a}) * coalesce(z.z, 0)) END)) END AS p_value
FROM {source} s LEFT JOIN (
  SELECT s.{key} AS zkey, sum(
    CASE WHEN (s.n - 2) % 2 = 0
         THEN pow(1 - {a} * {a}, t.j - 1) * exp(lgamma(t.j - 0.5) - lgamma(0.5) - lgamma(t.j))
         ELSE pow(1 - {a} * {a}, t.j - 1) * exp(lgamma(t.j) + lgamma(1.5) - lgamma(t.j + 0.5)) END) AS z
  FROM {source} s JOIN range(1, 100000) t(j) ON t.j <= (s.n - 2) // 2
  WHERE s.r IS NOT NULL GROUP BY s.{key}) z ON z.zkey IS NOT DISTINCT FROM s.{key}
"""


STATISTICAL_TESTS_SQL = CLEAN_RELATIONS_SQL + DAILY_PNL_CTE + """,
g AS (SELECT sentiment, count(*) AS n, avg(net_pnl) AS m, var_pop(net_pnl) AS v
      FROM tagged_realized WHERE net_pnl IS NOT NULL GROUP BY sentiment),
tot AS (SELECT count(*) AS k, sum(n) AS big_n, sum(n * m) / sum(n) AS grand FROM g),
av AS (SELECT CASE WHEN k = 5 AND big_n > 5 AND sum(g.n * g.v) > 0
                   THEN (sum(g.n * (g.m - grand) * (g.m - grand)) / 4) / (sum(g.n * g.v) / (big_n - 5)) END AS f,
              big_n - 5 AS d
       FROM g, tot GROUP BY k, big_n, grand),
anova AS (SELECT 'ANOVA (PnL ~ Sentiment)' AS test, f AS statistic,
                 exp(-d / 2.0 * ln(1 + 4 * f / d)) * (1 + d / 2.0 * 4 * f / (d + 4 * f)) AS p_value FROM av),
pairs AS (SELECT CAST(fg_value AS DOUBLE) AS x, mean_pnl AS y FROM daily WHERE fg_value IS NOT NULL AND mean_pnl IS NOT NULL),
ranked AS (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS x,
                  rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS y FROM pairs),
corr AS (
  SELECT 'Pearson r (FG vs daily PnL)' AS test, count(*) AS n,
         CASE WHEN count(*) >= 3 THEN covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) END AS r FROM pairs
  UNION ALL
  SELECT 'Spearman rho (FG vs daily PnL)', count(*),
         CASE WHEN count(*) >= 3 THEN covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) END FROM ranked),
corr_p AS (""" + t_test_p_sql("corr", "test") + """)
SELECT test, statistic, p_value, coalesce(p_value < 0.05, false) AS significant FROM anova
UNION ALL
SELECT test, r, p_value, coalesce(p_value < 0.05, false) FROM corr_p
"""

LAGGED_SENTIMENT_CORRELATION_SQL = CLEAN_RELATIONS_SQL + """,
daily AS (SELECT date, avg(net_pnl) AS mean_pnl FROM tagged_realized GROUP BY date HAVING avg(net_pnl) IS NOT NULL),
pairs AS (SELECT l.lag_days, CAST(i.fg_value AS DOUBLE) AS x, d.mean_pnl AS y
          FROM daily d CROSS JOIN range(0, 8) l(lag_days)
          JOIN clean_index i ON i.date = d.date - CAST(l.lag_days AS INTEGER) WHERE i.fg_value IS NOT NULL),
c AS (SELECT CAST(l.lag_days AS INTEGER) AS lag_days, count(p.x) AS n,
             CASE WHEN count(p.x) >= 3 THEN covar_samp(p.x, p.y) / nullif(stddev_samp(p.x) * stddev_samp(p.y), 0) END AS r
      FROM range(0, 8) l(lag_days) LEFT JOIN pairs p ON p.lag_days = l.lag_days GROUP BY l.lag_days),
cp AS (""" + t_test_p_sql("c", "lag_days") + """)
SELECT lag_days, CAST(n AS BIGINT) AS n, r AS pearson_r, p_value FROM cp ORDER BY lag_days
"""
