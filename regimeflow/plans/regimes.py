"""Analyses by sentiment regime.

Every aggregate here groups tagged trades by a handful of keys (five regimes,
a few coins or bands), so Spark combines partial aggregates on the map side
and shuffles only a few rows per task; the skew of one regime holding a third
of all trades never reaches a single task. Results that must list all five
regimes join a five-row literal domain at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import clip, guarded_ratio, sum_or_zero, win_rate
from regimeflow.operators.quantiles import exact_quantiles
from regimeflow.operators.relations import complete_regimes, domain, ordered_small
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.schema import (
    CLIP_HI,
    CLIP_LO,
    CLOSE_LONG,
    CLOSE_SHORT,
    OPEN_LONG,
    OPEN_SHORT,
    RATIO_GUARD,
    REGIMES,
    STRATEGIES,
)


def sentiment_distribution(spark: SparkSession, index: DataFrame) -> DataFrame:
    """Index rows per regime, all five, 0 when none."""
    counts = index.where(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(F.count(F.lit(1)).alias("days"))
    return complete_regimes(spark, counts, {"days": F.lit(0).cast("long")})


SENTIMENT_DISTRIBUTION_SQL = CLEAN_RELATIONS_SQL + """
SELECT r.sentiment, CAST(count(i.sentiment) AS BIGINT) AS days
FROM regimes r LEFT JOIN clean_index i ON i.sentiment = r.sentiment
GROUP BY r.sentiment, r.regime_order ORDER BY r.regime_order
"""


def volume_by_sentiment(spark: SparkSession, tagged: DataFrame) -> DataFrame:
    """Count, total and mean of non-NULL ``size_usd`` per regime."""
    agg = tagged.groupBy("sentiment").agg(
        F.count("size_usd").alias("trade_count"),
        sum_or_zero("size_usd").alias("total_usd"),
        F.avg("size_usd").alias("avg_usd"),
    )
    return complete_regimes(spark, agg)


VOLUME_BY_SENTIMENT_SQL = CLEAN_RELATIONS_SQL + """,
agg AS (SELECT sentiment, CAST(count(size_usd) AS BIGINT) AS trade_count,
               coalesce(sum(size_usd), 0) AS total_usd, avg(size_usd) AS avg_usd
        FROM tagged GROUP BY sentiment)
SELECT r.sentiment, a.trade_count, a.total_usd, a.avg_usd
FROM regimes r LEFT JOIN agg a USING (sentiment) ORDER BY r.regime_order
"""


def pnl_by_sentiment(spark: SparkSession, tagged_realized: DataFrame) -> DataFrame:
    """Net PnL statistics per regime over tagged realized trades.

    ``profit_factor = gains / |losses + 1e-9|``: a regime without losses
    gives gains times 1e9, and an absent regime gives 0.
    """
    x = F.col("net_pnl")
    agg = tagged_realized.groupBy("sentiment").agg(
        F.count(x).alias("trades"),
        sum_or_zero(x).alias("total_pnl"),
        F.avg(x).alias("mean_pnl"),
        F.stddev_samp(x).alias("std_pnl"),
        win_rate(x).alias("win_rate"),
        F.max(x).alias("max_win"),
        F.min(x).alias("max_loss"),
        sum_or_zero(F.when(x > 0, x)).alias("_gains"),
        sum_or_zero(F.when(x < 0, x)).alias("_losses"),
    )
    median = exact_quantiles(tagged_realized, ["sentiment"], "net_pnl", [0.5], ["median_pnl"], most_groups=len(REGIMES))
    stats = agg.join(median, "sentiment", "left").select(
        "sentiment", "trades", "total_pnl", "mean_pnl", "median_pnl", "std_pnl", "win_rate", "max_win", "max_loss",
        (F.col("_gains") / F.abs(F.col("_losses") + F.lit(RATIO_GUARD))).alias("profit_factor"),
    )
    return complete_regimes(spark, stats, {"profit_factor": F.lit(0.0)})


PNL_BY_SENTIMENT_SQL = CLEAN_RELATIONS_SQL + """,
agg AS (
  SELECT sentiment,
         CAST(count(net_pnl) AS BIGINT) AS trades,
         coalesce(sum(net_pnl), 0) AS total_pnl,
         avg(net_pnl) AS mean_pnl,
         quantile_cont(net_pnl, 0.5) AS median_pnl,
         stddev_samp(net_pnl) AS std_pnl,
         count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate,
         max(net_pnl) AS max_win,
         min(net_pnl) AS max_loss,
         coalesce(sum(CASE WHEN net_pnl > 0 THEN net_pnl END), 0)
           / abs(coalesce(sum(CASE WHEN net_pnl < 0 THEN net_pnl END), 0) + 1e-9) AS profit_factor
  FROM tagged_realized GROUP BY sentiment)
SELECT r.sentiment, a.trades, a.total_pnl, a.mean_pnl, a.median_pnl, a.std_pnl, a.win_rate,
       a.max_win, a.max_loss, coalesce(a.profit_factor, 0) AS profit_factor
FROM regimes r LEFT JOIN agg a USING (sentiment) ORDER BY r.regime_order
"""


def clipped_pnl(tagged_realized: DataFrame, lo: float = CLIP_LO, hi: float = CLIP_HI) -> DataFrame:
    return tagged_realized.where(F.col("net_pnl").isNotNull()).select(
        "sentiment", clip("net_pnl", lo, hi).alias("v")
    )


def pnl_distribution(
    spark: SparkSession, tagged_realized: DataFrame, lo: float = CLIP_LO, hi: float = CLIP_HI
) -> DataFrame:
    """Box-plot statistics of clipped net PnL per regime that has values.

    Quartiles are interpolated; each whisker is the furthest value within
    1.5 IQR of the box and never lies inside it; notches are
    median -/+ 1.57 IQR / sqrt(n); outliers lie beyond the whiskers.
    """
    values = clipped_pnl(tagged_realized, lo, hi)
    quart = exact_quantiles(values, ["sentiment"], "v", [0.25, 0.5, 0.75], ["q1", "median", "q3"], most_groups=len(REGIMES))
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1"))
    # Second pass: fences from the (at most five) quartile rows, broadcast
    # back. No value lies between a fence and its whisker, so the values
    # beyond the whiskers are exactly those beyond the fences.
    v = F.col("v")
    fence_lo = F.col("q1") - 1.5 * F.col("iqr")
    fence_hi = F.col("q3") + 1.5 * F.col("iqr")
    fenced = values.join(F.broadcast(quart), "sentiment").groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.first("iqr").alias("iqr"),
        F.min(F.when(v >= fence_lo, v)).alias("_lo"),
        F.max(F.when(v <= fence_hi, v)).alias("_hi"),
        F.count_if((v < fence_lo) | (v > fence_hi)).alias("outliers"),
    )
    notch = 1.57 * F.col("iqr") / F.sqrt(F.col("n"))
    out = fenced.select(
        "sentiment", "n", "q1", "median", "q3",
        F.least(F.coalesce("_lo", "q1"), F.col("q1")).alias("whisker_lo"),
        F.greatest(F.coalesce("_hi", "q3"), F.col("q3")).alias("whisker_hi"),
        (F.col("median") - notch).alias("notch_lo"),
        (F.col("median") + notch).alias("notch_hi"),
        "outliers",
    )
    regimes = domain(spark, "sentiment", REGIMES, "regime_order")
    return ordered_small(regimes.join(F.broadcast(out), "sentiment"), "regime_order").select(out.columns)


PNL_DISTRIBUTION_SQL = CLEAN_RELATIONS_SQL + """,
v AS (SELECT sentiment, CASE WHEN net_pnl < -500 THEN -500.0 WHEN net_pnl > 1000 THEN 1000.0 ELSE net_pnl END AS v
      FROM tagged_realized WHERE net_pnl IS NOT NULL),
q AS (SELECT sentiment, CAST(count(*) AS BIGINT) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY sentiment),
w AS (SELECT q.sentiment,
             least(coalesce(min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END), q.q1), q.q1) AS whisker_lo,
             greatest(coalesce(max(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END), q.q3), q.q3) AS whisker_hi
      FROM q JOIN v USING (sentiment) GROUP BY q.sentiment, q.q1, q.q3),
o AS (SELECT w.sentiment, CAST(count(*) FILTER (WHERE v.v < w.whisker_lo OR v.v > w.whisker_hi) AS BIGINT) AS outliers
      FROM w JOIN v USING (sentiment) GROUP BY w.sentiment)
SELECT q.sentiment, q.n, q.q1, q.median, q.q3, w.whisker_lo, w.whisker_hi,
       q.median - 1.57 * (q.q3 - q.q1) / sqrt(q.n) AS notch_lo,
       q.median + 1.57 * (q.q3 - q.q1) / sqrt(q.n) AS notch_hi,
       o.outliers
FROM regimes r JOIN q USING (sentiment) JOIN w USING (sentiment) JOIN o USING (sentiment)
ORDER BY r.regime_order
"""


def pnl_histogram(
    spark: SparkSession,
    tagged_realized: DataFrame,
    lo: float = CLIP_LO,
    hi: float = CLIP_HI,
    width: float = 50.0,
) -> DataFrame:
    """Counts of clipped net PnL per regime in fixed-width bins; every
    regime and bin is listed, empty bins with 0. The top edge falls in the
    last bin."""
    n_bins = int(round((hi - lo) / width))
    values = clipped_pnl(tagged_realized, lo, hi)
    bin_no = F.least((F.floor(F.col("v") / width) - F.lit(lo / width)).cast("int"), F.lit(n_bins - 1))
    counts = values.groupBy("sentiment", bin_no.alias("bin")).agg(F.count(F.lit(1)).alias("trades"))
    grid = domain(spark, "sentiment", REGIMES, "regime_order").select(
        "sentiment", "regime_order", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin")
    )
    out = ordered_small(grid.join(counts, ["sentiment", "bin"], "left"), "regime_order", "bin")
    return out.select(
        "sentiment",
        (F.lit(lo) + F.col("bin") * F.lit(width)).cast("double").alias("bin_lo"),
        F.coalesce("trades", F.lit(0).cast("long")).alias("trades"),
    )


PNL_HISTOGRAM_SQL = CLEAN_RELATIONS_SQL + """,
v AS (SELECT sentiment, CASE WHEN net_pnl < -500 THEN -500.0 WHEN net_pnl > 1000 THEN 1000.0 ELSE net_pnl END AS v
      FROM tagged_realized WHERE net_pnl IS NOT NULL),
c AS (SELECT sentiment, least(CAST(floor((v + 500) / 50) AS INTEGER), 29) AS bin, count(*) AS trades
      FROM v GROUP BY ALL),
g AS (SELECT r.sentiment, r.regime_order, b.bin FROM regimes r, range(30) b(bin))
SELECT g.sentiment, CAST(-500 + g.bin * 50 AS DOUBLE) AS bin_lo, CAST(coalesce(c.trades, 0) AS BIGINT) AS trades
FROM g LEFT JOIN c ON c.sentiment = g.sentiment AND c.bin = g.bin
ORDER BY g.regime_order, g.bin
"""


def long_short_by_sentiment(spark: SparkSession, tagged: DataFrame) -> DataFrame:
    """Counts of the four named directions per regime and the long share
    of opening trades ``100 * open_long / (open_long + open_short + 1e-9)``."""
    d = F.col("direction")
    agg = tagged.groupBy("sentiment").agg(
        F.count_if(d == OPEN_LONG).alias("open_long"),
        F.count_if(d == CLOSE_LONG).alias("close_long"),
        F.count_if(d == OPEN_SHORT).alias("open_short"),
        F.count_if(d == CLOSE_SHORT).alias("close_short"),
    )
    zero = F.lit(0).cast("long")
    out = complete_regimes(spark, agg, {c: zero for c in ["open_long", "close_long", "open_short", "close_short"]})
    return out.withColumn(
        "long_pct", F.lit(100.0) * guarded_ratio("open_long", F.col("open_long") + F.col("open_short"))
    )


LONG_SHORT_BY_SENTIMENT_SQL = CLEAN_RELATIONS_SQL + """,
agg AS (SELECT sentiment,
               count(*) FILTER (WHERE direction = 'Open Long') AS ol, count(*) FILTER (WHERE direction = 'Close Long') AS cl,
               count(*) FILTER (WHERE direction = 'Open Short') AS os, count(*) FILTER (WHERE direction = 'Close Short') AS cs
        FROM tagged GROUP BY sentiment)
SELECT r.sentiment,
       CAST(coalesce(ol, 0) AS BIGINT) AS open_long, CAST(coalesce(cl, 0) AS BIGINT) AS close_long,
       CAST(coalesce(os, 0) AS BIGINT) AS open_short, CAST(coalesce(cs, 0) AS BIGINT) AS close_short,
       100.0 * coalesce(ol, 0) / (coalesce(ol, 0) + coalesce(os, 0) + 1e-9) AS long_pct
FROM regimes r LEFT JOIN agg USING (sentiment) ORDER BY r.regime_order
"""


def coin_preference(spark: SparkSession, tagged: DataFrame, k: int = 6) -> DataFrame:
    """USD volume and its share per regime among the k most traded coins.

    The coins are chosen once over all regimes, by row count (ties by
    ascending coin). The trades are scanned once into an aggregate per
    (regime, coin), partially combined before the shuffle; it holds at most
    five rows per coin, so ranking the coins over it is a small window, and
    one global aggregate of it yields every (regime, rank) volume, which
    regimes occur and each rank's coin. Regimes that occur at all get a row
    per chosen coin (0 when the coin is absent there); absent regimes get
    NULL volume and share.
    """
    cells = tagged.groupBy("sentiment", "coin").agg(
        F.count(F.lit(1)).alias("_n"), sum_or_zero("size_usd").alias("volume_usd")
    )
    # At most five rows per coin: one shuffle gathers them into a single
    # partition, which both windows and the global aggregate below accept
    # without further exchanges (the aggregate above stays parallel).
    cells = cells.repartition(1)
    cells = cells.withColumn("_rows", F.sum("_n").over(Window.partitionBy("coin")))
    by_rows = Window.orderBy(F.col("coin").isNull(), F.desc("_rows"), "coin")
    cells = cells.withColumn("coin_rank", F.when(F.col("coin").isNotNull(), F.dense_rank().over(by_rows) - 1))
    measures = [F.max(F.when(F.col("coin_rank") == i, F.col("coin"))).alias(f"_coin{i}") for i in range(k)]
    for r, regime in enumerate(REGIMES):
        in_regime = F.col("sentiment") == regime
        measures.append(F.count_if(in_regime).alias(f"_seen{r}"))
        measures += [sum_or_zero(F.when(in_regime & (F.col("coin_rank") == i), F.col("volume_usd"))).alias(f"_v{r}_{i}") for i in range(k)]
    totals = cells.agg(*measures)
    grid = F.array(*[
        F.struct(
            F.lit(regime).alias("sentiment"),
            F.lit(r).alias("regime_order"),
            F.lit(i).alias("coin_rank"),
            F.col(f"_coin{i}").alias("coin"),
            F.when(F.col(f"_seen{r}") > 0, F.col(f"_v{r}_{i}")).alias("volume_usd"),
        )
        for r, regime in enumerate(REGIMES)
        for i in range(k)
    ])
    rows = totals.select(F.inline(grid)).where(F.col("coin").isNotNull())
    rows = rows.withColumn(
        "share_pct",
        F.try_divide(F.lit(100.0) * F.col("volume_usd"), F.sum("volume_usd").over(Window.partitionBy("sentiment"))),
    )
    return ordered_small(rows, "regime_order", "coin_rank").select("sentiment", "coin", "volume_usd", "share_pct")


COIN_PREFERENCE_SQL = CLEAN_RELATIONS_SQL + """,
top AS (SELECT coin, row_number() OVER (ORDER BY count(*) DESC, coin) AS coin_rank
        FROM tagged WHERE coin IS NOT NULL GROUP BY coin ORDER BY count(*) DESC, coin LIMIT 6),
present AS (SELECT DISTINCT sentiment FROM tagged),
vol AS (SELECT p.sentiment, t.coin, t.coin_rank,
               coalesce((SELECT sum(size_usd) FROM tagged x WHERE x.sentiment = p.sentiment AND x.coin = t.coin), 0) AS volume_usd
        FROM present p, top t),
shares AS (SELECT sentiment, coin, volume_usd,
                  CASE WHEN sum(volume_usd) OVER (PARTITION BY sentiment) <> 0
                       THEN 100.0 * volume_usd / sum(volume_usd) OVER (PARTITION BY sentiment) END AS share_pct
           FROM vol)
SELECT r.sentiment, t.coin, s.volume_usd, s.share_pct
FROM regimes r CROSS JOIN top t LEFT JOIN shares s ON s.sentiment = r.sentiment AND s.coin = t.coin
ORDER BY r.regime_order, t.coin_rank
"""


def strategy_label() -> F.Column:
    """The strategy a trade belongs to by its exit side and day's regime;
    NULL for Neutral days and other sides."""
    label = None
    for name, side, moods in STRATEGIES:
        cond = (F.col("side") == side) & F.col("sentiment").isin(moods)
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    return label


def strategy_comparison(spark: SparkSession, tagged_realized: DataFrame) -> DataFrame:
    """Mean net PnL of the four contrarian/trend strategies, in report order."""
    agg = (
        tagged_realized.select(strategy_label().alias("strategy"), "net_pnl")
        .where(F.col("strategy").isNotNull())
        .groupBy("strategy")
        .agg(F.avg("net_pnl").alias("avg_net_pnl"))
    )
    return in_strategy_order(spark, agg)


def in_strategy_order(spark: SparkSession, agg: DataFrame) -> DataFrame:
    """``avg_net_pnl`` of all four strategies, NULL for those without trades."""
    names = domain(spark, "strategy", [s[0] for s in STRATEGIES], "strategy_order")
    out = names.join(F.broadcast(agg), "strategy", "left")
    return ordered_small(out, "strategy_order").select("strategy", "avg_net_pnl")


STRATEGY_COMPARISON_SQL = CLEAN_RELATIONS_SQL + """,
s AS (SELECT * FROM (VALUES ('Contrarian Buy (Buy in Fear)', 0, 'BUY', 'Fear'),
                            ('Trend Buy (Buy in Greed)', 1, 'BUY', 'Greed'),
                            ('Contrarian Sell (Sell in Greed)', 2, 'SELL', 'Greed'),
                            ('Trend Sell (Sell in Fear)', 3, 'SELL', 'Fear')) v(strategy, ord, side, mood))
SELECT s.strategy,
       (SELECT avg(net_pnl) FROM tagged_realized t
        WHERE t.side = s.side AND t.sentiment IN (s.mood, 'Extreme ' || s.mood)) AS avg_net_pnl
FROM s ORDER BY s.ord
"""


def fee_burden_by_sentiment(spark: SparkSession, tagged: DataFrame) -> DataFrame:
    """Fees per regime against traded volume (basis points) and against
    gross realized PnL."""
    agg = tagged.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("fills"),
        sum_or_zero("fee").alias("total_fee"),
        sum_or_zero("size_usd").alias("total_usd"),
        sum_or_zero("closed_pnl").alias("gross_pnl"),
    )
    zero = F.lit(0.0)
    out = complete_regimes(
        spark, agg, {"fills": F.lit(0).cast("long"), "total_fee": zero, "total_usd": zero, "gross_pnl": zero}
    )
    return out.select(
        "sentiment", "fills", "total_fee", "total_usd",
        F.when(F.col("total_usd") != 0, F.lit(10000.0) * F.col("total_fee") / F.col("total_usd")).alias("fee_bps"),
        "gross_pnl",
        F.when(F.col("gross_pnl") != 0, F.col("total_fee") / F.col("gross_pnl")).alias("fee_share"),
    )


FEE_BURDEN_BY_SENTIMENT_SQL = CLEAN_RELATIONS_SQL + """,
agg AS (SELECT sentiment, count(*) AS fills, coalesce(sum(fee), 0) AS total_fee,
               coalesce(sum(size_usd), 0) AS total_usd, coalesce(sum(closed_pnl), 0) AS gross_pnl
        FROM tagged GROUP BY sentiment)
SELECT r.sentiment, CAST(coalesce(fills, 0) AS BIGINT) AS fills, coalesce(total_fee, 0.0) AS total_fee,
       coalesce(total_usd, 0.0) AS total_usd,
       CASE WHEN coalesce(total_usd, 0) <> 0 THEN 10000.0 * total_fee / total_usd END AS fee_bps,
       coalesce(gross_pnl, 0.0) AS gross_pnl,
       CASE WHEN coalesce(gross_pnl, 0) <> 0 THEN total_fee / gross_pnl END AS fee_share
FROM regimes r LEFT JOIN agg USING (sentiment) ORDER BY r.regime_order
"""


def direction_mix_by_sentiment(spark: SparkSession, tagged: DataFrame) -> DataFrame:
    """Rows per regime and exact direction value, with the share of the
    regime's rows that have a direction."""
    counts = (
        tagged.where(F.col("direction").isNotNull())
        .groupBy("sentiment", "direction")
        .agg(F.count(F.lit(1)).alias("fills"))
    )
    share = F.lit(100.0) * F.col("fills") / F.sum("fills").over(Window.partitionBy("sentiment"))
    order = domain(spark, "sentiment", REGIMES, "regime_order")
    out = counts.withColumn("share_pct", share).join(F.broadcast(order), "sentiment")
    return ordered_small(out, "regime_order", "direction").select("sentiment", "direction", "fills", "share_pct")


DIRECTION_MIX_BY_SENTIMENT_SQL = CLEAN_RELATIONS_SQL + """,
c AS (SELECT sentiment, direction, count(*) AS fills FROM tagged WHERE direction IS NOT NULL GROUP BY ALL)
SELECT c.sentiment, c.direction, CAST(c.fills AS BIGINT) AS fills,
       100.0 * c.fills / sum(c.fills) OVER (PARTITION BY c.sentiment) AS share_pct
FROM c JOIN regimes r USING (sentiment) ORDER BY r.regime_order, c.direction
"""


def sentiment_side_rollup(spark: SparkSession, tagged_realized: DataFrame) -> DataFrame:
    """Net PnL totals per regime and side, per regime, and overall."""
    x = F.col("net_pnl")
    agg = tagged_realized.rollup("sentiment", "side").agg(
        F.grouping_id().alias("_g"),
        F.count(x).alias("trades"),
        sum_or_zero(x).alias("total_pnl"),
        F.avg(x).alias("mean_pnl"),
    )
    level = F.when(F.col("_g") == 0, "sentiment_side").when(F.col("_g") == 1, "sentiment").otherwise("all")
    order = domain(spark, "sentiment", REGIMES, "regime_order")
    out = agg.withColumn("level", level).join(F.broadcast(order), "sentiment", "left")
    return out.orderBy(F.col("_g").desc(), "regime_order", "side").select(
        "level", "sentiment", "side", "trades", "total_pnl", "mean_pnl"
    )


SENTIMENT_SIDE_ROLLUP_SQL = CLEAN_RELATIONS_SQL + """
SELECT CASE grouping(sentiment, side) WHEN 0 THEN 'sentiment_side' WHEN 1 THEN 'sentiment' ELSE 'all' END AS level,
       sentiment, side, CAST(count(net_pnl) AS BIGINT) AS trades,
       coalesce(sum(net_pnl), 0) AS total_pnl, avg(net_pnl) AS mean_pnl
FROM tagged_realized GROUP BY ROLLUP (sentiment, side)
ORDER BY 1, 2, 3
"""


def coin_sentiment_pnl(tagged_realized: DataFrame) -> DataFrame:
    """Net PnL statistics per coin and regime pair that occurs."""
    x = F.col("net_pnl")
    return (
        tagged_realized.where(F.col("coin").isNotNull())
        .groupBy("coin", "sentiment")
        .agg(
            F.count(x).alias("trades"),
            sum_or_zero(x).alias("total_pnl"),
            F.avg(x).alias("mean_pnl"),
            win_rate(x).alias("win_rate"),
            sum_or_zero("size_usd").alias("volume_usd"),
        )
        .orderBy("coin", "sentiment")
    )


COIN_SENTIMENT_PNL_SQL = CLEAN_RELATIONS_SQL + """
SELECT coin, sentiment, CAST(count(net_pnl) AS BIGINT) AS trades, coalesce(sum(net_pnl), 0) AS total_pnl,
       avg(net_pnl) AS mean_pnl, count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate,
       coalesce(sum(size_usd), 0) AS volume_usd
FROM tagged_realized WHERE coin IS NOT NULL GROUP BY coin, sentiment ORDER BY coin, sentiment
"""


def fg_bucket_pnl(spark: SparkSession, tagged_realized: DataFrame) -> DataFrame:
    """Net PnL statistics per ten-point band of the index value (100 falls
    in the 90 band); all ten bands listed."""
    x = F.col("net_pnl")
    bucket = F.least(F.floor(F.col("fg_value") / 10).cast("int") * 10, F.lit(90))
    agg = (
        tagged_realized.where(F.col("fg_value").isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(x).alias("trades"), F.sum(x).alias("total_pnl"), F.avg(x).alias("mean_pnl"), win_rate(x).alias("win_rate"))
    )
    bands = spark.range(0, 100, 10).select(F.col("id").cast("int").alias("bucket"))
    out = ordered_small(bands.join(F.broadcast(agg), "bucket", "left"), "bucket")
    return out.select(
        "bucket",
        F.coalesce("trades", F.lit(0).cast("long")).alias("trades"),
        F.coalesce("total_pnl", F.lit(0.0)).alias("total_pnl"),
        "mean_pnl",
        "win_rate",
    )


FG_BUCKET_PNL_SQL = CLEAN_RELATIONS_SQL + """,
agg AS (SELECT least(CAST(floor(fg_value / 10) AS INTEGER) * 10, 90) AS bucket,
               count(net_pnl) AS trades, sum(net_pnl) AS total_pnl, avg(net_pnl) AS mean_pnl,
               count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate
        FROM tagged_realized WHERE fg_value IS NOT NULL GROUP BY 1)
SELECT CAST(b.bucket AS INTEGER) AS bucket, CAST(coalesce(trades, 0) AS BIGINT) AS trades,
       coalesce(total_pnl, 0.0) AS total_pnl, mean_pnl, win_rate
FROM range(0, 100, 10) b(bucket) LEFT JOIN agg ON agg.bucket = b.bucket ORDER BY b.bucket
"""


def size_bucket_pnl(tagged_realized: DataFrame) -> DataFrame:
    """Net PnL statistics per order of magnitude of ``size_usd``."""
    x = F.col("net_pnl")
    return (
        tagged_realized.where(F.col("size_usd") > 0)
        .groupBy(F.floor(F.log10("size_usd")).cast("int").alias("bucket"))
        .agg(
            F.count(x).alias("trades"),
            sum_or_zero(x).alias("total_pnl"),
            F.avg(x).alias("mean_pnl"),
            win_rate(x).alias("win_rate"),
            F.sum("size_usd").alias("volume_usd"),
        )
        .orderBy("bucket")
    )


SIZE_BUCKET_PNL_SQL = CLEAN_RELATIONS_SQL + """
SELECT CAST(floor(log10(size_usd)) AS INTEGER) AS bucket, CAST(count(net_pnl) AS BIGINT) AS trades,
       coalesce(sum(net_pnl), 0) AS total_pnl, avg(net_pnl) AS mean_pnl,
       count(*) FILTER (WHERE net_pnl > 0) / count(*) AS win_rate, sum(size_usd) AS volume_usd
FROM tagged_realized WHERE size_usd > 0 GROUP BY 1 ORDER BY 1
"""
