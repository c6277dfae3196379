"""Matched positions and account effects against plain Python."""

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimeflow import jobs
from regimeflow.plans import effects, round_trips
from regimeflow.plans import prepare as prep
from regimeflow.schema import REGIMES
from regimeflow.sources import tables


def by_walking(rows):
    """(entry, exit) -> [closed USD, net PnL], one fill after the other."""
    books, sums = defaultdict(deque), defaultdict(lambda: [0.0, 0.0])
    for r in sorted(rows, key=lambda r: (r["exec_time"], r["trade_id"])):
        queue, size = books[r["account"], r["coin"], r["side"]], Fraction(str(r["opened"] or r["closed"]))
        if r["is_open"]:
            if size:
                queue.append([size, r["regime"]])
            continue
        left, taken = size, []
        while left and queue:
            part = min(left, queue[0][0])
            taken.append((queue[0][1], part))
            queue[0][0] -= part
            left -= part
            if not queue[0][0]:
                queue.popleft()
        if left or not size:
            taken.append(("Unknown", left))
        for entry, part in taken:
            cell = sums[entry, r["regime"]]
            cell[0] += float(part) * r["exec_price"]
            cell[1] += r["pnl"] * (float(part / size) if size else 1.0)
    return sums


def compare(spark, raw, index):
    want = by_walking([r.asDict() for r in round_trips.book_fills(raw, index).collect()])
    got = round_trips.entry_regime_pnl(spark, raw, index).collect()
    names = [*REGIMES, "Unknown"]
    assert [(r.entry_sentiment, r.exit_sentiment) for r in got] == [(a, b) for a in names for b in names]
    for r in got:
        assert [r.closed_usd, r.net_pnl] == pytest.approx(want[r.entry_sentiment, r.exit_sentiment], rel=1e-9, abs=1e-6)
    return want


@pytest.mark.parametrize("which", ["small", "odd"])
def test_sample_tables(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    assert len(compare(spark, tables.read_trade_fills(spark, data_dir), prep.load(spark, data_dir).index)) > 20


def test_busy_books(spark, small_dir):
    """Fills made up for the test: few books, closes larger than what is open,
    ties in time, copies, sizes that are 0 or NaN."""
    draw, rows, start = random.Random(8), [], datetime(2024, 1, 1, tzinfo=timezone.utc)
    for i in range(3000):
        time = start + timedelta(minutes=draw.randrange(60 * 24 * 60))
        wall = (time + timedelta(minutes=330)).strftime("%d-%m-%Y %H:%M") if draw.random() > 0.02 else None
        size = draw.choice([0.1, 0.3, 7.0, 7.1, 1000.0, 0.000001, 0.0, float("nan")])
        direction = draw.choice(["Open Long", "Close Long", "Close Long", "Open Short", "Close Short", "Other", None])
        pnl = draw.choice([None, float("nan"), 5.0, -3.5])
        rows += [(draw.choice(["a", "A", "b"]), draw.choice(["X", "x"]), draw.uniform(1, 2), size, wall, direction, pnl, 0.5, i, time)] * draw.choice([1, 1, 2])
    schema = "account string, coin string, exec_price double, size_tokens double, ts_ist string, direction string, closed_pnl double, fee double, trade_id long, exec_time timestamp"
    raw, index = spark.createDataFrame(rows, schema).repartition(5), prep.load(spark, small_dir).index
    want = compare(spark, raw, index)
    assert sum(v[0] for (entry, _), v in want.items() if entry == "Unknown") > 1000
    nothing = round_trips.entry_regime_pnl(spark, raw.limit(0), index).collect()
    assert len(nothing) == 36 and all(r.closed_usd == r.net_pnl == 0 for r in nothing)


def test_fills_are_shuffled_to_their_days_once(spark, small_dir, monkeypatch):
    """After that, only the totals of days are shuffled, to the books and back; nothing stays stored."""
    raw, index = tables.read_trade_fills(spark, small_dir), prep.load(spark, small_dir).index
    shuffles, stored = {}, lambda: set(spark.sparkContext._jsc.getPersistentRDDs())
    planned = lambda df: df._jdf.queryExecution().executedPlan().toString()

    def watch(name):
        step = getattr(round_trips, name)

        def watched(rows):
            found = step(rows)
            plan = planned(found)  # it shows the plan of the stored rows wherever they are read
            shuffles[name] = plan.count("Exchange hash") - plan.count("InMemoryTableScan") * planned(rows).count("Exchange hash")
            return found

        monkeypatch.setattr(round_trips, name, watched)

    watch("book_stretches")
    watch("open_runs")
    before = stored()
    assert round_trips.entry_regime_pnl(spark, raw, index).count() == 36
    assert shuffles["book_stretches"] <= 2 and shuffles["open_runs"] <= 0 and stored() <= before


def test_books_without_a_name_are_left_out(spark, small_dir):
    """Fills made up for the test: the same trades again without account or coin add nothing."""
    raw, index = tables.read_trade_fills(spark, small_dir), prep.load(spark, small_dir).index
    values = lambda fills: [v for r in round_trips.entry_regime_pnl(spark, fills, index).collect() for v in r[2:]]
    nameless = [raw.withColumns({c: F.lit(None).cast("string"), "trade_id": -F.col("trade_id") - n}) for n, c in [(10**9, "account"), (10**12, "coin")]]
    assert values(raw.union(nameless[0]).union(nameless[1])) == pytest.approx(values(raw), rel=1e-9, abs=1e-6)


def dense_fit(rows):
    """Effects and clustered errors from one column per account and regime."""
    accounts = sorted({a for a, _, _ in rows})
    x = np.array([[a == b for b in accounts] + [r == s for s in effects.OTHERS] for a, r, _ in rows], float)
    y = np.array([v for _, _, v in rows])
    fit = np.linalg.lstsq(x, y, rcond=None)[0]
    within, rest = x[:, len(accounts) :].copy(), y - x @ fit
    owner = np.array([a for a, _, _ in rows])
    for a in accounts:
        within[owner == a] -= within[owner == a].mean(axis=0)
    inverse, scores = np.linalg.inv(within.T @ within), np.array([within[owner == a].T @ rest[owner == a] for a in accounts])
    return fit[len(accounts) :], np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))


def test_effects_equal_a_dense_fit(spark, small_dir):
    trades = prep.load(spark, small_dir).tagged_realized
    rows = [tuple(r) for r in trades.where("net_pnl is not null").select("account", "sentiment", "net_pnl").collect()]
    want, errors = dense_fit(rows)
    got = jobs.regime_effect_within_accounts(spark, small_dir).collect()
    assert [r.sentiment for r in got] == effects.OTHERS and sum(r.trades for r in got) < len(rows)
    assert [r.effect for r in got] == pytest.approx(want, rel=1e-6) and [r.std_error for r in got] == pytest.approx(errors, rel=1e-6)
    assert [r.t_stat for r in got] == pytest.approx(want / errors, rel=1e-6)
    assert [r.significant for r in got] == [abs(t) > 1.959964 for t in want / errors]


def test_effects_that_stay_open(spark):
    """Trades made up for the test: the regimes are connected only by the last account."""
    schema = "account string, sentiment string, net_pnl double"
    pairs = [("a", "Neutral"), ("a", "Fear"), ("b", "Greed"), ("b", "Extreme Greed"), ("b", "Extreme Fear"), ("a", "Fear")]
    rows = [(a, s, float(i * i)) for i, (a, s) in enumerate(pairs)]
    open_ = effects.regime_effect_within_accounts(spark, spark.createDataFrame(rows, schema)).collect()
    assert all(r.effect is r.std_error is r.t_stat is None and not r.significant for r in open_)
    assert {r.sentiment: r.trades for r in open_} == {"Extreme Fear": 1, "Fear": 2, "Greed": 1, "Extreme Greed": 1}
    rows += [("c", "Fear", 3.0), ("c", "Greed", 9.0), ("c", "Greed", None)]
    want, errors = dense_fit(rows[:-1])
    got = effects.regime_effect_within_accounts(spark, spark.createDataFrame(rows, schema)).collect()
    assert [r.effect for r in got] == pytest.approx(want) and [r.std_error for r in got] == pytest.approx(errors, abs=1e-9)
    one = [("a", s, float(i)) for i, s in enumerate(REGIMES)] + [("b", "Fear", 1.0)]
    lone = effects.regime_effect_within_accounts(spark, spark.createDataFrame(one, schema)).collect()
    assert all(r.effect is not None and r.std_error is None for r in lone)
    none = effects.regime_effect_within_accounts(spark, spark.createDataFrame([], schema)).collect()
    assert [(r.trades, r.effect) for r in none] == [(0, None)] * 4
