"""Hand-built rows through the cleaning, tagging and regime analyses.

The index and trade rows below are made up for the test; they cover raw
parsing, NULL amounts, empty and one-row groups, a day missing from the
index, a label outside the five regimes and an impossible date.
"""

import datetime as dt
import math

import pytest

from regimeflow.plans import dynamics, exposure, prepare, regimes, temporal, traders
from regimeflow.sources.tables import FEAR_GREED_SCHEMA, TRADE_FILLS_SCHEMA

INDEX = [
    ("2024-01-31", 30, "Fear"),
    ("2024-01-30", 10, "Extreme Fear"),
    ("2024-02-01", 50, "Neutral"),
    ("2024-02-02", 70, "Greed"),
    ("2024-02-04", 90, "Extreme Greed"),
    ("2024-02-05", 55, "greed"),
]

# account, coin, size_usd, side, ts_ist, direction, closed_pnl, fee
TRADES = [
    ("a", "BTC", 1000.0, "BUY", "30-01-2024 00:10", "Open Long", 0.0, 1.0),
    ("a", "BTC", 1100.0, "SELL", "30-01-2024 23:59", "Close Long", 101.0, 1.0),
    ("b", "ETH", 500.0, "BUY", "30-01-2024 09:00", "Close Short", -49.0, 1.0),
    ("b", "ETH", 200.0, "SELL", "31-01-2024 09:30", "Close Long", 0.5, 1.0),
    ("a", "SOL", 300.0, "SELL", "31-01-2024 10:00", "Other", 2.0, 2.0),
    ("c", "BTC", 400.0, "SELL", "01-02-2024 12:00", "Open Short", 0.0, 0.5),
    ("a", "BTC", 9000.0, "SELL", "2-2-2024 3:05", "Close Long", 2002.0, 2.0),
    ("b", "ETH", 600.0, "BUY", "02-02-2024 15:00", "Close Short", 9.0, -1.0),
    ("c", "SOL", 50.0, "BUY", "02-02-2024 19:00", None, None, 1.0),
    ("c", "BTC", 700.0, "BUY", "04-02-2024 18:00", "Close Short", -799.0, 1.0),
    ("a", "BTC", 100.0, "SELL", "03-02-2024 08:00", "Close Long", 5.0, 1.0),
    ("a", "BTC", 100.0, "SELL", "05-02-2024 08:00", "Close Long", 5.0, 1.0),
    ("b", "ETH", 100.0, "SELL", "31-02-2024 08:00", "Close Long", 5.0, 1.0),
]


@pytest.fixture(scope="module")
def prepared(spark):
    index = spark.createDataFrame([(d, v, c, 0) for d, v, c in INDEX], FEAR_GREED_SCHEMA)
    rows = [
        (a, c, 1.0, 1.0, s, side, ts, 0.0, d, pnl, "0x0", 1, True, fee, i, dt.datetime(2024, 1, 1))
        for i, (a, c, s, side, ts, d, pnl, fee) in enumerate(TRADES)
    ]
    trades = spark.createDataFrame(rows, TRADE_FILLS_SCHEMA)
    return prepare.prepare(index, trades)


def test_account_regime_positioning(spark):
    opened = [("a", "Fear", "Open Long"), ("a", "Extreme Fear", "Open Long"), ("a", "Greed", "Open Long")]
    opened += [("a", "Extreme Greed", "Open Short"), ("a", "Neutral", "Open Short"), ("a", "Fear", "Close Long")]
    opened += [("b", "Greed", "Open Short"), ("c", "Neutral", "Open Long"), ("c", "Fear", None), (None, "Fear", "Open Short")]
    opened += [("d", mood, f"Open {side}") for mood in ("Fear", "Greed", "Greed") for side in ("Long", "Short", "Short")]
    opened += [("e", "Fear", "Open Short"), ("e", "Greed", "Open Long")]
    tagged = spark.createDataFrame(opened, "account string, sentiment string, direction string")
    found = {r.account: tuple(r)[1:] for r in exposure.account_regime_positioning(tagged).collect()}
    assert found == {
        "a": (2, 2, 100.0, 50.0, 50.0, "contrarian"),
        "b": (0, 1, None, 0.0, None, None),
        "d": (3, 6, 100 / 3, 100 / 3, 0.0, "even"),
        "e": (1, 1, 0.0, 100.0, -100.0, "crowd"),
        None: (1, 0, 0.0, None, None, None),
    }


def test_row_counts(prepared):
    assert prepared.trades.count() == 13
    assert prepared.realized.count() == 11
    assert prepared.tagged.count() == 10
    assert prepared.tagged_realized.count() == 8


def test_unpadded_and_impossible_times(prepared):
    ts = {r["ts"] for r in prepared.trades.select("ts").collect()}
    assert dt.datetime(2024, 2, 2, 3, 5) in ts
    assert None in ts  # 31-02-2024 does not exist


def test_pnl_by_sentiment(spark, prepared):
    rows = {r["sentiment"]: r for r in regimes.pnl_by_sentiment(spark, prepared.tagged_realized).collect()}
    assert list(rows) == ["Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed"]
    ef = rows["Extreme Fear"]
    assert (ef["trades"], ef["total_pnl"], ef["median_pnl"]) == (2, 50.0, 25.0)
    assert math.isclose(ef["std_pnl"], 106.066017, rel_tol=1e-6)
    assert math.isclose(ef["profit_factor"], 2.00000000004, rel_tol=1e-9)
    assert rows["Fear"]["profit_factor"] == 0.0 and rows["Fear"]["win_rate"] == 0.0
    neutral = rows["Neutral"]
    assert neutral["trades"] is None and neutral["profit_factor"] == 0.0
    greed = rows["Greed"]
    assert (greed["trades"], greed["total_pnl"]) == (2, 2010.0)
    assert math.isclose(greed["win_rate"], 2 / 3) and math.isclose(greed["profit_factor"], 2.01e12, rel_tol=1e-9)
    assert rows["Extreme Greed"]["std_pnl"] is None


def test_strategy_comparison(spark, prepared):
    got = {r["strategy"]: r["avg_net_pnl"] for r in regimes.strategy_comparison(spark, prepared.tagged_realized).collect()}
    assert got["Contrarian Buy (Buy in Fear)"] == -50.0
    assert got["Trend Buy (Buy in Greed)"] == -395.0
    assert got["Contrarian Sell (Sell in Greed)"] == 2000.0
    assert math.isclose(got["Trend Sell (Sell in Fear)"], 33.166667, rel_tol=1e-6)


def test_trader_profile_and_cohorts(prepared):
    profile = traders.trader_profile(prepared.tagged_realized)
    got = {r["account"]: (r["trades"], r["total_pnl"]) for r in profile.collect()}
    assert got == {"a": (3, 2100.0), "b": (3, -40.5), "c": (1, -800.0)}
    cohorts = {(r["cohort"], r["account"]) for r in traders.trader_cohorts(profile).collect()}
    assert cohorts == {(c, a) for c in ("top", "bottom") for a in "abc"}


def test_monthly_cumulative(prepared):
    rows = temporal.monthly_cumulative_pnl(prepared.tagged_realized).collect()
    assert [(r["month"], r["total_pnl"], r["cumulative_pnl"]) for r in rows] == [
        (dt.date(2024, 1, 1), 49.5, 49.5),
        (dt.date(2024, 2, 1), 1210.0, 1259.5),
    ]


def test_unparseable_index_date_fails(spark):
    bad = spark.createDataFrame([("2024-13-45", 10, "Fear", 0)], FEAR_GREED_SCHEMA)
    with pytest.raises(Exception):
        prepare.clean_index(bad).collect()


def test_spell_days_restart_after_gaps_and_changes(spark):
    # Made-up index rows: a three-day Fear spell, a missing day, Fear again,
    # a day whose two rows disagree, then two Greed days.
    rows = [
        ("2024-03-01", 30, "Fear"),
        ("2024-03-02", 31, "Fear"),
        ("2024-03-03", 32, "Fear"),
        ("2024-03-05", 33, "Fear"),
        ("2024-03-06", 40, "Fear"),
        ("2024-03-06", 60, "Greed"),
        ("2024-03-07", 61, "Greed"),
        ("2024-03-08", 62, "Greed"),
    ]
    index = prepare.clean_index(spark.createDataFrame([(d, v, c, 0) for d, v, c in rows], FEAR_GREED_SCHEMA))
    got = {(str(r["date"]), r["sentiment"], r["spell_day"]) for r in dynamics.spell_days(index).collect()}
    assert got == {
        ("2024-03-01", "Fear", 1),
        ("2024-03-02", "Fear", 2),
        ("2024-03-03", "Fear", 3),
        ("2024-03-05", "Fear", 1),
        ("2024-03-07", "Greed", 1),
        ("2024-03-08", "Greed", 2),
    }


def test_regime_age_pnl_counts_each_trade_once(spark, prepared):
    out = {(r["sentiment"], r["age_band"]): r for r in dynamics.regime_age_pnl(spark, prepared.index, prepared.realized).collect()}
    assert len(out) == 30
    # 2024-01-30 opens an Extreme Fear spell; its two realized trades net 100 and -50.
    first = out[("Extreme Fear", "1")]
    assert (first["days"], first["trades"], first["total_pnl"], first["win_rate"]) == (1, 2, 50.0, 0.5)
    assert out[("Extreme Fear", "2-3")]["days"] == 0
    assert out[("Extreme Fear", "2-3")]["mean_pnl"] is None


def test_index_move_bands_at_their_edges(spark):
    # Made-up index values chosen so the day-over-day moves hit each band
    # edge; 2024-04-11 is missing and 2024-04-13 has two disagreeing rows.
    values = [50, 40, 31, 28, 26, 28, 31, 40, 50]
    rows = [(f"2024-04-{i + 1:02d}", v, "Neutral") for i, v in enumerate(values)]
    rows += [("2024-04-12", 50, "Neutral"), ("2024-04-13", 50, "Neutral"), ("2024-04-13", 51, "Neutral"), ("2024-04-14", 52, "Neutral")]
    index = prepare.clean_index(spark.createDataFrame([(d, v, c, 0) for d, v, c in rows], FEAR_GREED_SCHEMA))
    got = {str(r["date"]): (r["move"], r["move_band"]) for r in dynamics.index_moves(index).collect()}
    assert got == {
        "2024-04-02": (-10, "fall 10+"),
        "2024-04-03": (-9, "fall 3-9"),
        "2024-04-04": (-3, "fall 3-9"),
        "2024-04-05": (-2, "flat"),
        "2024-04-06": (2, "flat"),
        "2024-04-07": (3, "rise 3-9"),
        "2024-04-08": (9, "rise 3-9"),
        "2024-04-09": (10, "rise 10+"),
    }
