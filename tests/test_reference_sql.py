"""Each analysis against its reference SQL run in DuckDB on the same tables."""

import pytest

from regimeflow import jobs, oracle
from regimeflow.plans import (
    dynamics,
    exposure,
    maintenance,
    market_value,
    orders,
    persistence,
    prepare,
    quality,
    reactions,
    regimes,
    restatement,
    sessions,
    significance,
    similarity,
    temporal,
    traders,
)

CASES = {
    "clean_index": prepare.CLEAN_INDEX_SQL,
    "clean_trades": prepare.CLEAN_TRADES_SQL,
    "realized_trades": prepare.REALIZED_TRADES_SQL,
    "tag_trades": prepare.TAGGED_REALIZED_TRADES_SQL,
    "dataset_overview": quality.DATASET_OVERVIEW_SQL,
    "fill_validation": quality.FILL_VALIDATION_SQL,
    "index_validation": quality.INDEX_VALIDATION_SQL,
    "sentiment_distribution": regimes.SENTIMENT_DISTRIBUTION_SQL,
    "index_moving_average": temporal.INDEX_MOVING_AVERAGE_SQL,
    "volume_by_sentiment": regimes.VOLUME_BY_SENTIMENT_SQL,
    "pnl_by_sentiment": regimes.PNL_BY_SENTIMENT_SQL,
    "pnl_distribution": regimes.PNL_DISTRIBUTION_SQL,
    "pnl_histogram": regimes.PNL_HISTOGRAM_SQL,
    "long_short_by_sentiment": regimes.LONG_SHORT_BY_SENTIMENT_SQL,
    "coin_preference": regimes.COIN_PREFERENCE_SQL,
    "strategy_comparison": regimes.STRATEGY_COMPARISON_SQL,
    "fee_burden_by_sentiment": regimes.FEE_BURDEN_BY_SENTIMENT_SQL,
    "direction_mix_by_sentiment": regimes.DIRECTION_MIX_BY_SENTIMENT_SQL,
    "sentiment_side_rollup": regimes.SENTIMENT_SIDE_ROLLUP_SQL,
    "coin_sentiment_pnl": regimes.COIN_SENTIMENT_PNL_SQL,
    "fg_bucket_pnl": regimes.FG_BUCKET_PNL_SQL,
    "size_bucket_pnl": regimes.SIZE_BUCKET_PNL_SQL,
    "trader_profile": traders.TRADER_PROFILE_SQL,
    "trader_summary": traders.TRADER_SUMMARY_SQL,
    "trader_ranking": traders.TRADER_RANKING_SQL,
    "trader_cohorts": traders.TRADER_COHORTS_SQL,
    "cohort_comparison": traders.COHORT_COMPARISON_SQL,
    "trader_percentile_rank": traders.TRADER_PERCENTILE_RANK_SQL,
    "account_sentiment_pnl": traders.ACCOUNT_SENTIMENT_PNL_SQL,
    "account_coin_activity": traders.ACCOUNT_COIN_ACTIVITY_SQL,
    "account_drawdown": traders.ACCOUNT_DRAWDOWN_SQL,
    "account_activity_streaks": traders.ACCOUNT_ACTIVITY_STREAKS_SQL,
    "account_tenure": traders.ACCOUNT_TENURE_SQL,
    "rolling_account_pnl_30d": traders.ROLLING_ACCOUNT_PNL_30D_SQL,
    "weekday_sentiment_pnl": temporal.WEEKDAY_SENTIMENT_PNL_SQL,
    "hourly_activity": temporal.HOURLY_ACTIVITY_SQL,
    "hour_sentiment_pnl": temporal.HOUR_SENTIMENT_PNL_SQL,
    "monthly_cumulative_pnl": temporal.MONTHLY_CUMULATIVE_PNL_SQL,
    "daily_pnl": temporal.DAILY_PNL_SQL,
    "monthly_coverage": temporal.MONTHLY_COVERAGE_SQL,
    "pnl_trend_line": significance.PNL_TREND_LINE_SQL,
    "duplicate_fill_report": quality.DUPLICATE_FILL_REPORT_SQL,
    "account_spelling_check": quality.ACCOUNT_SPELLING_CHECK_SQL,
    "regime_transition_matrix": dynamics.REGIME_TRANSITION_MATRIX_SQL,
    "regime_spells": dynamics.REGIME_SPELLS_SQL,
    "regime_change_day_pnl": dynamics.REGIME_CHANGE_DAY_PNL_SQL,
    "order_fill_summary": orders.ORDER_FILL_SUMMARY_SQL,
    "coin_daily_vwap": orders.COIN_DAILY_VWAP_SQL,
    "statistical_tests": significance.STATISTICAL_TESTS_SQL,
    "lagged_sentiment_correlation": significance.LAGGED_SENTIMENT_CORRELATION_SQL,
    "account_sentiment_correlation": traders.ACCOUNT_SENTIMENT_CORRELATION_SQL,
    "asof_tag_trades": orders.ASOF_TAG_TRADES_SQL,
    "fill_amendment_merge": maintenance.FILL_AMENDMENT_MERGE_SQL,
    "tagged_trade_table_write": maintenance.TAGGED_TRADE_TABLE_WRITE_SQL,
    "trader_similarity": similarity.TRADER_SIMILARITY_SQL,
    "account_regime_exposure": exposure.ACCOUNT_REGIME_EXPOSURE_SQL,
    "account_regime_positioning": exposure.ACCOUNT_REGIME_POSITIONING_SQL,
    "coin_regime_rotation": exposure.COIN_REGIME_ROTATION_SQL,
    "strategy_by_account": exposure.STRATEGY_BY_ACCOUNT_SQL,
    "regime_age_pnl": dynamics.REGIME_AGE_PNL_SQL,
    "forward_return_by_sentiment": dynamics.FORWARD_RETURN_BY_SENTIMENT_SQL,
    "index_move_pnl": dynamics.INDEX_MOVE_PNL_SQL,
    "regime_survival": dynamics.REGIME_SURVIVAL_SQL,
    "trader_persistence": persistence.TRADER_PERSISTENCE_SQL,
    "strategy_walk_forward": persistence.STRATEGY_WALK_FORWARD_SQL,
    "report_restatement": restatement.REPORT_RESTATEMENT_SQL,
    "monthly_report_editions": restatement.MONTHLY_REPORT_EDITIONS_SQL,
    "account_market_pnl": market_value.ACCOUNT_MARKET_PNL_SQL,
    "loss_reaction_by_sentiment": reactions.LOSS_REACTION_BY_SENTIMENT_SQL,
    "trading_sessions_by_sentiment": sessions.TRADING_SESSIONS_BY_SENTIMENT_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    df = getattr(jobs, name)(spark, data_dir)
    cols, want = oracle.run_duckdb(CASES[name], data_dir)
    assert df.columns == cols
    assert oracle.diff_rows(oracle.rows_of(df), want) is None
