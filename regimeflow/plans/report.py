"""The findings and the whole report job.

``key_insights`` turns the regime, test, trader and strategy results into
eight numbered findings. ``full_report_run`` reads both raw tables, writes six
result tables and the findings file, and returns the row count of each output
as read back from storage. The findings and the strategies come from shared
moments of the net PnL; no trade is cached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regimeflow.plans import prepare as prep
from regimeflow.plans import moments, regimes, significance, traders
from regimeflow.schema import REGIMES, STRATEGIES
from regimeflow.sources import sinks

FEAR_SIDE = ["Extreme Fear", "Fear"]
TITLE = "Trading performance by market sentiment: key findings"

# Width of a finding's number and label, before its colon.
LABEL_WIDTH = 35


def _ordinal(values: list[str], c: str) -> F.Column:
    expr = None
    for i, v in enumerate(values):
        expr = F.when(F.col(c) == v, F.lit(i)) if expr is None else expr.when(F.col(c) == v, F.lit(i))
    return expr


def _extreme(df: DataFrame, label: str, value: str, order: list[str], greatest: bool) -> DataFrame:
    """One row ``subject, value``: the label with the greatest (or least)
    non-NULL value, the earlier label on ties; NULL when there is none."""
    rows = df.where(F.col(value).isNotNull()).withColumn("_o", _ordinal(order, label))
    if greatest:
        key = F.struct(F.col(value), (-F.col("_o")).alias("_neg"))
        picked = rows.agg(F.max_by(label, key).alias("subject"), F.max_by(value, key).alias("value"))
    else:
        key = F.struct(F.col(value), F.col("_o"))
        picked = rows.agg(F.min_by(label, key).alias("subject"), F.min_by(value, key).alias("value"))
    return picked


def _fmt(value: F.Column, digits: int) -> F.Column:
    return F.when(value.isNull(), "nan").otherwise(F.format_string(f"%.{digits}f", F.bround(value, digits)))


def key_insights(
    pnl: DataFrame,
    tests: DataFrame,
    summary: DataFrame,
    strategies: DataFrame,
    index: DataFrame,
) -> DataFrame:
    """Eight findings as ``n, subject, value, line``. A line is the number and
    label, padded to LABEL_WIDTH, and what was found; a missing part reads nan."""
    best = _extreme(pnl, "sentiment", "mean_pnl", REGIMES, True)
    worst = _extreme(pnl, "sentiment", "mean_pnl", REGIMES, False)
    wins = _extreme(pnl.withColumn("win_pct", F.col("win_rate") * 100), "sentiment", "win_pct", REGIMES, True)
    anova = tests.where(F.col("test") == significance.ANOVA_TEST).select(
        F.when(F.col("significant"), "SIG").otherwise("NOT SIG").alias("subject"), F.col("statistic").alias("value"), "p_value"
    )
    pearson = tests.where(F.col("test") == significance.PEARSON_TEST).select(
        F.when(F.col("significant"), "sig").otherwise("not sig").alias("subject"), F.col("statistic").alias("value")
    )
    profitable = summary.select(
        F.concat_ws(" / ", F.col("profitable").cast("string"), F.col("traders").cast("string")).alias("subject"),
        F.col("profitable").cast("double").alias("value"),
    )
    strategy = _extreme(strategies, "strategy", "avg_net_pnl", [s[0] for s in STRATEGIES], True)
    # Index rows on the fear side (as counted per regime by the sentiment
    # distribution) and all index rows, from one aggregate.
    days = index.agg(F.count_if(F.col("sentiment").isin(FEAR_SIDE)).alias("d"), F.count(F.lit(1)).alias("i"))
    fear = days.select(
        F.concat_ws(" / ", F.col("d").cast("string"), F.col("i").cast("string")).alias("subject"),
        F.try_divide(F.col("d") * 100.0, F.col("i")).alias("value"),
    )
    s, v = F.coalesce("subject", F.lit("nan")), F.col("value")
    found = [
        ("BEST sentiment for avg PnL", best, F.format_string("%s (avg $%s)", s, _fmt(v, 2))),
        ("WORST sentiment for avg PnL", worst, F.format_string("%s (avg $%s)", s, _fmt(v, 2))),
        ("BEST win rate sentiment", wins, F.format_string("%s (%s%%)", s, _fmt(v, 1))),
        ("ANOVA significance", anova, F.format_string("F=%s, p=%s (%s)", _fmt(v, 3), _fmt(F.col("p_value"), 4), s)),
        ("Pearson r (FG value vs PnL)", pearson, F.format_string("%s (%s)", _fmt(v, 4), s)),
        ("Profitable traders", profitable, s),
        ("Best strategy (contrarian)", strategy, s),
        ("Fear-dominated market days", fear, F.format_string("%s (%s%%)", s, _fmt(v, 1))),
    ]
    out = None
    for n, (label, df, ending) in enumerate(found, 1):
        line = F.concat(F.lit(f"{n}. {label}".ljust(LABEL_WIDTH) + ": "), ending)
        row = df.select(F.lit(n).alias("n"), F.col("subject").cast("string"), F.col("value").cast("double"), line.alias("line"))
        out = row if out is None else out.unionByName(row)
    return out.orderBy("n")


def findings_lines(insights: DataFrame) -> DataFrame:
    """The findings as text lines under a title and a rule line."""
    cells = F.array(
        F.struct(F.lit(-1).alias("n"), F.lit(TITLE).alias("line")),
        F.struct(F.lit(0).alias("n"), F.lit("=" * len(TITLE)).alias("line")),
    )
    head = insights.sparkSession.range(1).select(F.inline(cells))
    return head.unionByName(insights.select("n", "line"))


OUTPUT_HEADERS = {
    "volume_by_sentiment": ("trade_volume_by_sentiment", ["sentiment", "trade_count", "total_usd", "avg_usd"]),
    "pnl_by_sentiment": (
        "pnl_stats_by_sentiment",
        ["sentiment", "trades", "total_pnl", "mean_pnl", "median_pnl", "std_pnl", "win_rate", "max_win", "max_loss", "profit_factor"],
    ),
    "trader_profile": (
        "trader_profile",
        ["Account", "trades", "total_pnl", "mean_pnl", "win_rate", "total_volume", "avg_size", "max_loss", "max_win",
         "pnl_std", "sharpe_proxy", "profitability"],
    ),
    "long_short_by_sentiment": (
        "long_short_ratio_by_sentiment",
        ["sentiment", "Long", "Close Long", "Short", "Close Short", "Long_pct"],
    ),
    "statistical_tests": ("statistical_tests", ["test", "statistic", "p_value", "significant"]),
    "strategy_comparison": ("contrarian_analysis", ["Strategy", "Avg Net PnL"]),
}
FINDINGS_FILE = "key_insights"


def full_report_run(spark: SparkSession, index_raw: DataFrame, trades_raw: DataFrame, out_dir: str) -> DataFrame:
    """Run every report analysis and write the outputs under ``out_dir``,
    replacing an earlier run. An unparseable index date fails the run
    before anything is written."""
    bad = index_raw.where(
        F.col("index_date").isNotNull() & F.try_to_date(F.col("index_date"), "yyyy-MM-dd").isNull()
    ).limit(1).collect()
    if bad:
        raise ValueError(f"unparseable index_date: {bad[0]['index_date']!r}")
    p = prep.prepare(index_raw, trades_raw)
    cells = moments.pnl_cells(p.tagged_realized)
    strategies = moments.strategy_comparison(spark, cells)
    tables = {
        "volume_by_sentiment": regimes.volume_by_sentiment(spark, p.tagged),
        "pnl_by_sentiment": regimes.pnl_by_sentiment(spark, p.tagged_realized),
        "trader_profile": traders.trader_profile(p.tagged_realized),
        "long_short_by_sentiment": regimes.long_short_by_sentiment(spark, p.tagged),
        "statistical_tests": significance.statistical_tests(p.tagged_realized, p.index),
        "strategy_comparison": strategies,
    }
    counts = []
    for name, df in tables.items():
        file_name, header = OUTPUT_HEADERS[name]
        path = f"{out_dir}/{file_name}"
        small = name != "trader_profile"
        sinks.write_table(df, path, header, single_file=small)
        counts.append((name, sinks.read_table(spark, path).count()))
    insights = key_insights(
        moments.regime_means(cells), moments.headline_tests(cells, p.index), moments.trader_summary(cells), strategies, p.index
    )
    path = f"{out_dir}/{FINDINGS_FILE}"
    sinks.write_lines(findings_lines(insights), path)
    counts.append((FINDINGS_FILE, sinks.read_lines(spark, path).count() - 2))
    return spark.createDataFrame(counts, "output string, rows bigint")
