"""Worked examples of report editions, market value and reactions to losses.
All fills, corrections and index days are made up for the tests."""

from datetime import date, datetime, timedelta, timezone

import pytest

from regimeflow.plans import market_value, reactions, restatement

FILLS = (
    "trade_id long, order_id long, account string, coin string, side string, direction string, exec_price double,"
    " size_tokens double, size_usd double, closed_pnl double, fee double, ts_ist string, exec_time timestamp"
)
AMENDMENTS = "amendment_id long, trade_id long, amended_at timestamp, action string, closed_pnl double, fee double"
NAN = float("nan")


def at(month, day, hour=6):
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def fill(trade_id, time, account="a", side="BUY", direction="Open Long", price=1.0, tokens=1.0, usd=1.0, pnl=0.0, fee=0.0, order_id=None):
    wall = (time + timedelta(minutes=330)).strftime("%d-%m-%Y %H:%M")
    return (trade_id, order_id or trade_id, account, "X", side, direction, price, tokens, usd, pnl, fee, wall, time)


@pytest.fixture(scope="module")
def index(spark):
    days = [(date(2024, m, d), 50, "Fear" if d < 15 else "Greed") for m in (1, 2, 3) for d in range(1, 29) if d != 20]
    return spark.createDataFrame(days, "date date, fg_value int, sentiment string")


def test_editions_keep_what_was_known(spark, index):
    fills = [fill(1, at(1, 5), pnl=10.0, fee=1.0), fill(2, at(1, 6), pnl=-4.0), fill(3, at(2, 5), pnl=0.0), fill(4, at(2, 20), pnl=99.0)]
    first = [(1, 1, at(2, 1), "update", 20.0, None), (2, 3, at(1, 1), "update", 7.0, None)]  # one is dated before its fill
    later = [(3, 2, at(3, 1), "cancel", None, None), (4, 1, at(3, 2), "update", None, 2.0), (5, 9, at(4, 1), "update", 5.0, None)]

    def editions(amendments):
        raw = spark.createDataFrame(fills + fills[:2], FILLS)
        rows = restatement.monthly_report_editions(spark, raw, index, spark.createDataFrame(amendments, AMENDMENTS)).collect()
        assert len(rows) == 5 * len({r.edition for r in rows})
        return {r.edition.month: tuple(r)[2:] for r in rows if r.sentiment == "Fear"}

    known = {1: (2, 5.0, 0.5, 5.0, 0.0), 2: (3, 22.0, 2 / 3, 7.0, 10.0)}
    assert editions(first) == known
    assert editions(first + later + later) == known | {3: (2, 25.0, 1.0, 0.0, 3.0), 4: (2, 25.0, 1.0, 0.0, 0.0)}


def test_market_value_shows_open_losses(spark, index):
    fills = [
        fill(1, at(1, 5), price=10.0, tokens=2.0, fee=0.5), fill(2, at(1, 5, 7), "B", price=11.0),
        fill(3, at(1, 14), "b", " sell ", price=9.0), fill(4, at(1, 16), "c", price=4.0, fee=NAN), fill(5, at(1, 20), "c", price=5.0),
        fill(6, at(1, 21), "d", price=NAN), fill(7, at(1, 21), "d", side="HOLD"),
    ]
    got = market_value.account_market_pnl(spark.createDataFrame(fills + fills[:3], FILLS), index).collect()
    cells = {(r.account, r.sentiment): tuple(r)[2:] for r in got}
    assert len(got) == len(cells) == 18
    # "a" holds two: 11 on the first evening, then 9, 4 and, on a day without a regime, 5.
    assert cells["a", "Fear"] == (-4.0, 2.0, 0.5, -2.5) and cells["a", "Greed"][0] == -10.0 and cells["a", "Unknown"][0] == 2.0
    assert cells["b", "Fear"] == (-2.0, 0.0, 0.0, -2.0) and cells["b", "Greed"][3] == 0.0
    assert cells["c", "Greed"] == (0.0, 0.0, 0.0, 0.0) and cells["c", "Unknown"] == (1.0, 0.0, 0.0, 1.0)


def test_reactions_follow_directly(spark, index):
    close = {"direction": "Close Long", "side": "SELL"}
    fills = [
        fill(1, at(1, 1), usd=5.0), fill(2, at(1, 2), pnl=-1.0, **close), fill(3, at(1, 2, 7), "A", usd=6.0),
        fill(4, at(1, 2, 8), usd=1.0), fill(5, at(1, 3), pnl=3.0, fee=3.0, **close), fill(6, at(1, 3, 7), direction="Buy"),
        fill(7, at(1, 5, 6), usd=1.0), fill(8, at(1, 6), pnl=3.0, **close), fill(9, at(1, 6, 7), usd=NAN), fill(10, at(1, 7), "b"),
        fill(11, at(1, 8), pnl=2.0, **close), fill(12, at(1, 20), usd=1.0),
    ]
    got = reactions.loss_reaction_by_sentiment(spark, spark.createDataFrame(fills * 2, FILLS), index).collect()
    assert len(got) == 10
    assert {tuple(r)[:2]: tuple(r)[2:] for r in got if r.reactions} == {
        ("Fear", "loss"): (2, 50.0, (60 + 48 * 60) / 2), ("Fear", "win"): (1, None, 60.0),
    }
