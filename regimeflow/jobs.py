"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is the folder holding the raw tables as
``<name>.parquet`` (``fear_greed_daily``, ``trade_fills``,
``fill_amendments``). Each job reads what it needs, prepares it and returns
the analysis as a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimeflow.plans import (
    approx,
    dynamics,
    effects,
    exposure,
    maintenance,
    market_value,
    models,
    moments,
    orders,
    persistence,
    quality,
    reactions,
    reconcile,
    regimes,
    report,
    restatement,
    round_trips,
    sessions,
    significance,
    similarity,
    temporal,
    traders,
)
from regimeflow.plans import prepare as prep
from regimeflow.session import run_dir
from regimeflow.sources import tables


def clean_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.sorted_index(prep.load(spark, data_dir).index)


def clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.load(spark, data_dir).trades


def realized_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.load(spark, data_dir).realized


def tag_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.load(spark, data_dir).tagged_realized


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.sentiment_distribution(spark, prep.load(spark, data_dir).index)


def volume_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.volume_by_sentiment(spark, prep.load(spark, data_dir).tagged)


def pnl_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.pnl_by_sentiment(spark, prep.load(spark, data_dir).tagged_realized)


def pnl_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.pnl_distribution(spark, prep.load(spark, data_dir).tagged_realized)


def pnl_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.pnl_histogram(spark, prep.load(spark, data_dir).tagged_realized)


def long_short_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.long_short_by_sentiment(spark, prep.load(spark, data_dir).tagged)


def coin_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.coin_preference(spark, prep.load(spark, data_dir).tagged)


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.strategy_comparison(spark, prep.load(spark, data_dir).tagged_realized)


def fee_burden_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.fee_burden_by_sentiment(spark, prep.load(spark, data_dir).tagged)


def direction_mix_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.direction_mix_by_sentiment(spark, prep.load(spark, data_dir).tagged)


def sentiment_side_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.sentiment_side_rollup(spark, prep.load(spark, data_dir).tagged_realized)


def coin_sentiment_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.coin_sentiment_pnl(prep.load(spark, data_dir).tagged_realized)


def fg_bucket_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.fg_bucket_pnl(spark, prep.load(spark, data_dir).tagged_realized)


def size_bucket_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return regimes.size_bucket_pnl(prep.load(spark, data_dir).tagged_realized)


# --- traders and accounts ---------------------------------------------------


def trader_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.trader_profile(prep.load(spark, data_dir).tagged_realized)


def trader_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.trader_summary(trader_profile(spark, data_dir))


def trader_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.trader_ranking(trader_profile(spark, data_dir))


def trader_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.trader_cohorts(trader_profile(spark, data_dir))


def cohort_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    cohorts = traders.trader_cohorts(traders.trader_profile(p.tagged_realized))
    return traders.cohort_comparison(spark, p.tagged_realized, cohorts)


def trader_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.trader_percentile_rank(trader_profile(spark, data_dir))


def account_sentiment_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.account_sentiment_pnl(prep.load(spark, data_dir).tagged_realized)


def account_coin_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.account_coin_activity(prep.load(spark, data_dir).trades)


def account_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.account_drawdown(prep.load(spark, data_dir).realized)


def account_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.account_activity_streaks(prep.load(spark, data_dir).trades)


def account_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.account_tenure(prep.load(spark, data_dir).trades)


def rolling_account_pnl_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    return traders.rolling_account_pnl_30d(prep.load(spark, data_dir).realized)


def account_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return traders.account_sentiment_correlation(p.tagged_realized, p.index)


# --- time patterns ----------------------------------------------------------


def weekday_sentiment_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.weekday_sentiment_pnl(spark, prep.load(spark, data_dir).tagged_realized)


def index_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.index_moving_average(prep.load(spark, data_dir).index)


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.hourly_activity(prep.load(spark, data_dir).tagged_realized)


def hour_sentiment_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.hour_sentiment_pnl(prep.load(spark, data_dir).tagged_realized)


def monthly_cumulative_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal.monthly_cumulative_pnl(prep.load(spark, data_dir).tagged_realized)


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return temporal.daily_pnl(p.tagged_realized, p.index)


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return temporal.monthly_coverage(p.trades, p.index)


# --- significance -----------------------------------------------------------


def statistical_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return significance.statistical_tests(p.tagged_realized, p.index)


def pnl_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return significance.pnl_trend_line(p.tagged_realized, p.index)


def lagged_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return significance.lagged_sentiment_correlation(p.tagged_realized, p.index)


def permutation_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance.permutation_anova(spark, prep.load(spark, data_dir).tagged_realized)


def bootstrap_strategy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return significance.bootstrap_strategy_interval(spark, prep.load(spark, data_dir).tagged_realized)


def regime_effect_within_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return effects.regime_effect_within_accounts(spark, prep.load(spark, data_dir).tagged_realized)


# --- positions, sessions and whether results last ---------------------------


def entry_regime_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trips.entry_regime_pnl(spark, tables.read_trade_fills(spark, data_dir), prep.load(spark, data_dir).index)


def trading_sessions_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    index = prep.load(spark, data_dir).index
    return sessions.trading_sessions_by_sentiment(spark, tables.read_trade_fills(spark, data_dir), index)


def account_market_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_value.account_market_pnl(tables.read_trade_fills(spark, data_dir), prep.load(spark, data_dir).index)


def loss_reaction_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    index = prep.load(spark, data_dir).index
    return reactions.loss_reaction_by_sentiment(spark, tables.read_trade_fills(spark, data_dir), index)


def trader_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence.trader_persistence(spark, prep.load(spark, data_dir).realized)


def strategy_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    return persistence.strategy_walk_forward(prep.load(spark, data_dir).tagged_realized)


# --- overview and data quality ----------------------------------------------


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return quality.dataset_overview(p.index, p.trades)


def fill_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fill_validation(spark, tables.read_trade_fills(spark, data_dir), run_dir(spark, "fill_validation"))


def index_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.index_validation(tables.read_fear_greed(spark, data_dir))


def duplicate_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_fill_report(tables.read_trade_fills(spark, data_dir))


def account_spelling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.account_spelling_check(tables.read_trade_fills(spark, data_dir))


def late_fill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_fill_report(tables.read_trade_fills_in_stored_order(spark, data_dir))


def pnl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.pnl_reconciliation(spark, prep.load(spark, data_dir).tagged_realized)


# --- exposure across accounts, coins and strategies -------------------------


def account_regime_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.account_regime_exposure(prep.load(spark, data_dir).tagged)


def account_regime_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.account_regime_positioning(prep.load(spark, data_dir).tagged)


def coin_regime_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return exposure.coin_regime_rotation(p.index, p.tagged)


def strategy_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.strategy_by_account(prep.load(spark, data_dir).tagged_realized)


# --- regime dynamics --------------------------------------------------------


def regime_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return dynamics.regime_transition_matrix(spark, prep.load(spark, data_dir).index)


def regime_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return dynamics.regime_spells(prep.load(spark, data_dir).index)


def regime_change_day_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return dynamics.regime_change_day_pnl(spark, p.index, p.tagged_realized)


def regime_age_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return dynamics.regime_age_pnl(spark, p.index, p.realized)


def forward_return_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    index = prep.load(spark, data_dir).index
    return dynamics.forward_return_by_sentiment(spark, index, tables.read_trade_fills(spark, data_dir))


def regime_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return dynamics.regime_survival(prep.load(spark, data_dir).index)


def index_move_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return dynamics.index_move_pnl(spark, p.index, p.realized)


def regime_stationary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dynamics.regime_stationary_distribution(spark, prep.load(spark, data_dir).index)


# --- orders, prices and as-of tagging ---------------------------------------


def order_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.order_fill_summary(tables.read_trade_fills(spark, data_dir))


def coin_daily_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.coin_daily_vwap(tables.read_trade_fills(spark, data_dir))


def asof_tag_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    return orders.asof_tag_trades(p.trades, p.index)


# --- approximate and sampled ------------------------------------------------


def approx_pnl_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_pnl_quantiles(spark, prep.load(spark, data_dir).tagged_realized)


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_accounts(prep.load(spark, data_dir).trades)


def approx_heavy_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_coins(prep.load(spark, data_dir).tagged)


def stratified_trade_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_trade_sample(prep.load(spark, data_dir).tagged_realized)


# --- the report -------------------------------------------------------------


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    cells = moments.pnl_cells(p.tagged_realized)
    return report.key_insights(
        moments.regime_means(cells),
        moments.headline_tests(cells, p.index),
        moments.trader_summary(cells),
        moments.strategy_comparison(spark, cells),
        p.index,
    )


def full_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.full_report_run(
        spark,
        tables.read_fear_greed(spark, data_dir),
        tables.read_trade_fills(spark, data_dir),
        run_dir(spark, "report"),
    )


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prep.load(spark, data_dir)
    fills, amendments = tables.read_trade_fills(spark, data_dir), tables.read_fill_amendments(spark, data_dir)
    return restatement.report_restatement(spark, p.tagged_realized, fills, p.index, amendments)


def monthly_report_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all editions of the regime report as a table and return it."""
    fills, amendments = tables.read_trade_fills(spark, data_dir), tables.read_fill_amendments(spark, data_dir)
    editions = restatement.monthly_report_editions(spark, fills, prep.load(spark, data_dir).index, amendments)
    path = f"{run_dir(spark, 'report_editions')}/editions"
    editions.write.parquet(path)
    return spark.read.schema(editions.schema).parquet(path)


# --- table maintenance ------------------------------------------------------


def fill_amendment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bucketed trade table, merge all corrections into it twice
    (the second run must change nothing) and return the table."""
    base = run_dir(spark, "amendment_merge")
    table = f"{base}/trades"
    maintenance.create_trade_table(tables.read_trade_fills(spark, data_dir), table)
    amendments = tables.read_fill_amendments(spark, data_dir)
    maintenance.fill_amendment_merge(spark, table, amendments, f"{base}/unmatched")
    return maintenance.fill_amendment_merge(spark, table, amendments, f"{base}/unmatched")


def tagged_trade_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tagged trades partitioned by month and regime (twice: the
    rerun replaces the same partitions) and report the written partitions."""
    tagged = prep.load(spark, data_dir).tagged
    path = f"{run_dir(spark, 'tagged_table')}/tagged"
    maintenance.write_tagged_partitions(tagged, path)
    return maintenance.write_tagged_partitions(tagged, path)


# --- models -----------------------------------------------------------------


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged_realized = prep.load(spark, data_dir).tagged_realized
    return models.win_probability_model(tagged_realized, f"{run_dir(spark, 'win_model')}/model")


def trader_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.trader_clusters(trader_profile(spark, data_dir))


def next_day_regime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.next_day_regime_model(spark, prep.load(spark, data_dir).index)


def trader_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.trader_similarity(prep.load(spark, data_dir).realized)
