"""Queries without reference SQL, checked against brute-force versions,
published values, round trips or their stated error bounds."""

import math
import random
from datetime import date, timedelta

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regimeflow import jobs
from regimeflow.functions.columns import parse_day_first_wallclock
from regimeflow.plans import significance
from regimeflow.functions.stats import f_test_p_four_groups, t_test_p_from_r
from regimeflow.operators.positions import global_rank, global_row_number
from regimeflow.operators.quantiles import exact_quantiles
from regimeflow.plans import maintenance, moments, regimes, report, similarity, traders
from regimeflow.plans import prepare as prep
from regimeflow.schema import REGIMES
from regimeflow.sources import tables


def test_p_values_match_published_vectors(spark):
    df = spark.createDataFrame(
        [(0.0016807166711085553, 419, 0.9726373987446753), (0.00247622218403712, 419, 0.9596955337504133), (0.5, 4, 0.5)],
        "r double, n long, p double",
    )
    for r in df.select("p", t_test_p_from_r(F.col("r"), F.col("n")).alias("got")).collect():
        assert math.isclose(r["got"], r["p"], rel_tol=1e-10)
    f = spark.range(1).select(f_test_p_four_groups(F.lit(7.808210353756675), F.lit(104397.0)).alias("p")).first()["p"]
    assert math.isclose(f, 2.749820611548348e-06, rel_tol=1e-9)


def test_small_p_values_keep_their_digits(spark):
    cases = [(0.8, 100), (-0.8, 101), (0.6, 200), (0.6, 201), (0.95, 40), (0.3, 150), (0.44, 103), (0.44, 106)]
    df = spark.createDataFrame([*cases, (1.0, 50)], "r double, n long")
    *got, none = [r["p"] for r in df.select(t_test_p_from_r(F.col("r"), F.col("n")).alias("p")).collect()]
    for (r, n), p in zip(cases, got, strict=True):
        # Under independence r has the density (1 - x^2)^(n/2 - 2) / B(1/2, n/2 - 1).
        beta = math.exp(math.lgamma(0.5) + math.lgamma(n / 2 - 1) - math.lgamma(n / 2 - 0.5))
        step = (1 - abs(r)) / 100_000
        tail = sum((1 - (abs(r) + (i + 0.5) * step) ** 2) ** (n / 2 - 2) for i in range(100_000)) * step
        assert math.isclose(p, 2 * tail / beta, rel_tol=1e-6), (r, n)
    assert none == 0


def test_quantiles_equal_pandas(spark):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), float(rng.randint(-20, 20)) if rng.random() > 0.1 else None) for _ in range(700)]
    rows += [("d", 3.0)]  # a group of one value
    df = spark.createDataFrame(rows, "g string, x double")
    probs, names = [0.25, 0.5, 0.75, 0.99], ["a", "b", "c", "d"]
    pdf = pd.DataFrame(rows, columns=["g", "x"]).dropna()
    for accuracy in (10, 10_000):  # wide brackets and narrow ones
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", probs, names, accuracy).collect()}
        for p, name in zip(probs, names):
            want = pdf.groupby("g")["x"].quantile(p).to_dict()
            assert set(got) == set(want) and all(math.isclose(got[g][name], want[g], abs_tol=1e-9) for g in want)


def test_global_positions_match_row_number(spark):
    rng = random.Random(9)
    df = spark.createDataFrame([(f"k{i}", float(rng.randint(0, 30))) for i in range(300)], "k string, v double")
    got = {r["k"]: r["position"] for r in global_row_number(df, [F.desc("v"), F.asc("k")]).collect()}
    pdf = df.toPandas().sort_values(["v", "k"], ascending=[False, True]).reset_index(drop=True)
    assert got == {k: i + 1 for i, k in enumerate(pdf["k"])}
    ranks = {r["k"]: r["rank"] for r in global_rank(df, "v").collect()}
    pdf["rank"] = pdf["v"].rank(method="min").astype(int)
    assert ranks == dict(zip(pdf["k"], pdf["rank"]))


def test_late_fill_report_brute_force(spark, odd_dir):
    got = {r["band"]: (r["rows"], r["max_lateness_s"]) for r in jobs.late_fill_report(spark, odd_dir).collect()}
    raw = tables.read_trade_fills_in_stored_order(spark, odd_dir).select("row_index", F.unix_micros("exec_time").alias("t")).toPandas()
    raw = raw.sort_values("row_index")
    prior = raw["t"].cummax().shift(1)
    late = ((prior - raw["t"]) / 1e6).where(lambda s: s > 0)
    bands = pd.cut(late, [0, 3600, 86400, 7 * 86400, float("inf")], labels=["up_to_1h", "1h_to_1d", "1d_to_7d", "over_7d"])
    assert got["on_time"][0] == int(late.isna().sum())
    for band in ["up_to_1h", "1h_to_1d", "1d_to_7d", "over_7d"]:
        sel = late[bands == band]
        assert got[band][0] == len(sel)
        if len(sel):
            assert math.isclose(got[band][1], sel.max(), rel_tol=1e-9)


def test_asof_tag_trades_brute_force(spark, small_dir):
    got = jobs.asof_tag_trades(spark, small_dir).select("date", "index_date", "fg_value", "lag_days").toPandas()
    p = prep.load(spark, small_dir)
    trades = p.trades.where(F.col("date").isNotNull()).select("date").toPandas()
    idx = prep.labelled_index(p.index).toPandas()
    days = sorted(idx["date"].unique())
    expected = 0
    for d in trades["date"]:
        before = [x for x in days if x <= d]
        if before:
            expected += int((idx["date"] == before[-1]).sum())
    assert len(got) == expected
    assert (got["lag_days"] >= 0).all()
    assert (got["lag_days"] == got.apply(lambda r: (r["date"] - r["index_date"]).days, axis=1)).all()


def test_fill_amendment_merge_brute_force(spark, odd_dir):
    merged = jobs.fill_amendment_merge(spark, odd_dir).toPandas().set_index("trade_id")
    fills = tables.read_trade_fills(spark, odd_dir).toPandas().drop_duplicates("trade_id").set_index("trade_id")
    am = tables.read_fill_amendments(spark, odd_dir).toPandas().drop_duplicates("amendment_id")
    am = am.sort_values(["amended_at", "amendment_id"])
    state = {t: [r["closed_pnl"], r["fee"], True] for t, r in fills.iterrows()}
    for _, a in am.iterrows():
        s = state.get(a["trade_id"])
        if s is None or not s[2]:
            continue
        if a["action"] == "cancel":
            s[2] = False
        else:
            if not pd.isna(a["closed_pnl"]):
                s[0] = a["closed_pnl"]
            if not pd.isna(a["fee"]):
                s[1] = a["fee"]
    alive = {t: s for t, s in state.items() if s[2]}
    assert set(merged.index) == set(alive)
    for t, (pnl, fee, _) in alive.items():
        row = merged.loc[t]
        assert (pd.isna(pnl) and pd.isna(row["closed_pnl"])) or row["closed_pnl"] == pnl
        assert (pd.isna(fee) and pd.isna(row["fee"])) or row["fee"] == fee


def test_approx_bounds(spark, small_dir):
    p = prep.load(spark, small_dir)
    values = p.tagged_realized.where(F.col("net_pnl").isNotNull()).select("sentiment", "net_pnl").toPandas()
    for r in jobs.approx_pnl_quantiles(spark, small_dir).collect():
        v = values[values["sentiment"] == r["sentiment"]]["net_pnl"].sort_values().tolist()
        n = len(v)
        assert r["n"] == n
        lo = sum(1 for x in v if x < r["value"]) + 1
        hi = sum(1 for x in v if x <= r["value"])
        assert lo - 0.01 * n - 1 <= r["q"] * n <= hi + 0.01 * n + 1
    exact = p.trades.where(F.col("date").isNotNull()).groupBy("date").agg(F.count_distinct("account").alias("e")).toPandas()
    est = jobs.approx_daily_active_accounts(spark, small_dir).toPandas().merge(exact, on="date")
    assert ((est["accounts"] - est["e"]).abs() <= 0.05 * est["e"]).all()
    coins = p.tagged.where(F.col("coin").isNotNull()).groupBy("coin").count().toPandas()
    total = coins["count"].sum()
    heavy = {r["coin"]: r["trades"] for r in jobs.approx_heavy_coins(spark, small_dir).collect()}
    exact_counts = dict(zip(coins["coin"], coins["count"]))
    for coin, count in exact_counts.items():
        if count >= 0.01 * total:
            assert coin in heavy
        if count < 0.005 * total:
            assert coin not in heavy
    for coin, est_count in heavy.items():
        assert abs(est_count - exact_counts[coin]) <= 0.005 * total


def test_stratified_sample_is_a_subset(spark, small_dir):
    sample = jobs.stratified_trade_sample(spark, small_dir)
    full = prep.load(spark, small_dir).tagged_realized
    assert sample.exceptAll(full).count() == 0


def test_stationary_distribution_is_fixed_point(spark, small_dir):
    shares = {r["sentiment"]: r["share"] for r in jobs.regime_stationary_distribution(spark, small_dir).collect()}
    matrix = jobs.regime_transition_matrix(spark, small_dir).collect()
    p = {(r["from_sentiment"], r["to_sentiment"]): (r["share_pct"] or 0.0) / 100 for r in matrix}
    assert math.isclose(sum(shares.values()), 1.0, rel_tol=1e-12)
    for b in shares:
        assert abs(sum(shares[a] * p[(a, b)] for a in shares) - shares[b]) < 1e-9


def test_reconciliation_and_findings(spark, small_dir):
    assert all(r["matches"] for r in jobs.pnl_reconciliation(spark, small_dir).collect())


def expected_findings(pnl, tests, summary, strategies, days):
    """The findings from the results of the other analyses, in plain Python."""
    shown = lambda x, digits: "nan" if x is None else f"{x:.{digits}f}"
    known = lambda rows, value: [r for r in rows if r[value] is not None] or [{0: None, value: None}]
    best, worst = max(known(pnl, "mean_pnl"), key=lambda r: r["mean_pnl"] or 0), min(known(pnl, "mean_pnl"), key=lambda r: r["mean_pnl"] or 0)
    wins, strategy = max(known(pnl, "win_rate"), key=lambda r: r["win_rate"] or 0), max(known(strategies, "avg_net_pnl"), key=lambda r: r["avg_net_pnl"] or 0)
    rate = None if wins["win_rate"] is None else 100 * wins["win_rate"]
    (f, p, sig), (r, _, correlated) = [(t["statistic"], t["p_value"], t["significant"]) for t in tests[:2]]
    fear, rows = sum(d["days"] for d in days[:2]), days[-1]["days"]
    anova, pearson = "SIG" if sig else "NOT SIG", "sig" if correlated else "not sig"
    share = 100 * fear / rows if rows else None
    name = lambda x: x or "nan"
    profitable = f"{summary['profitable']} / {summary['traders']}"
    return [
        (1, best[0], best["mean_pnl"], f"1. BEST sentiment for avg PnL      : {name(best[0])} (avg ${shown(best['mean_pnl'], 2)})"),
        (2, worst[0], worst["mean_pnl"], f"2. WORST sentiment for avg PnL     : {name(worst[0])} (avg ${shown(worst['mean_pnl'], 2)})"),
        (3, wins[0], rate, f"3. BEST win rate sentiment         : {name(wins[0])} ({shown(rate, 1)}%)"),
        (4, anova, f, f"4. ANOVA significance              : F={shown(f, 3)}, p={shown(p, 4)} ({anova})"),
        (5, pearson, r, f"5. Pearson r (FG value vs PnL)     : {shown(r, 4)} ({pearson})"),
        (6, profitable, float(summary["profitable"]), f"6. Profitable traders              : {profitable}"),
        (7, strategy[0], strategy["avg_net_pnl"], f"7. Best strategy (contrarian)      : {name(strategy[0])}"),
        (8, f"{fear} / {rows}", share, f"8. Fear-dominated market days      : {fear} / {rows} ({shown(share, 1)}%)"),
    ]


@pytest.mark.parametrize("which", ["small", "odd", "no trades", "nothing"])
def test_findings(spark, data_root, which):
    data_dir = f"{data_root}/{'odd' if which == 'odd' else 'sf0.001'}"
    p = prep.load(spark, data_dir)
    index = p.index.limit(0) if which == "nothing" else p.index
    trades = p.tagged_realized if which in ("small", "odd") else p.tagged_realized.limit(0)
    cells = moments.pnl_cells(trades)
    got = report.key_insights(
        moments.regime_means(cells), moments.headline_tests(cells, index), moments.trader_summary(cells),
        moments.strategy_comparison(spark, cells), index,
    ).collect()
    want = expected_findings(
        regimes.pnl_by_sentiment(spark, trades).collect(), significance.statistical_tests(trades, index).collect(),
        traders.trader_summary(traders.trader_profile(trades)).first(), regimes.strategy_comparison(spark, trades).collect(),
        [*regimes.sentiment_distribution(spark, index).collect(), {"days": index.count()}],
    )
    for found, expected in zip(got, want, strict=True):
        assert (found.n, found.subject, found.line) == (expected[0], expected[1], expected[3])
        assert found.value == (expected[2] if expected[2] is None else pytest.approx(expected[2], rel=1e-9))


def test_similarity_of_nearly_constant_series(spark):
    """Made up for the test: b hardly varies on its shared days, far from its mean; c is constant there."""
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(40)]
    series = {"a": [float(n % 7) for n in range(25)], "b": [1e6 + n % 7 * 1e-3 for n in range(25)] + [-1e7] * 15, "c": [5.5] * 25 + [9.0] * 15}
    rows = [(name, day, value) for name, values in series.items() for day, value in zip(days, values)]
    realized = spark.createDataFrame(rows, "account string, date date, net_pnl double")
    got = {(r.account_a, r.account_b): r.pearson_r for r in similarity.trader_similarity(realized).collect()}
    assert got["a", "b"] == pytest.approx(1, abs=1e-6) and got["a", "c"] is None and got["b", "c"] == pytest.approx(-1)


def test_win_model_beats_regime_baseline(spark, data_root):
    from regimeflow.plans import models

    data_dir = f"{data_root}/sf0.01"
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    scored = jobs.win_probability_model(spark, data_dir)
    auc = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="y").evaluate(
        scored.select("prob", F.col("label").cast("double").alias("y"))
    )
    base = models.regime_baseline_auc(prep.load(spark, data_dir).tagged_realized, scored)
    assert auc >= base - 0.01


def test_full_report_round_trip(spark, small_dir):
    counts = {r["output"]: r["rows"] for r in jobs.full_report_run(spark, small_dir).collect()}
    assert counts["pnl_by_sentiment"] == 5 and counts["key_insights"] == 8
    assert counts["trader_profile"] == jobs.trader_profile(spark, small_dir).count()


def test_similarity_tasks_get_one_row_for_each_account(spark, monkeypatch):
    """What a task holds does not grow with the account's name for every day."""
    rows = [(f"a{n}", date(2024, 1, day), float(n * day)) for n in range(3) for day in range(1, 29)]
    realized = spark.createDataFrame(rows, "account string, date date, net_pnl double")
    count = lambda table: pa.table({"account_a": ["-"], "account_b": ["-"], "common_days": [len(table)], "pearson_r": [0.0]})
    monkeypatch.setattr(similarity, "_pair_stats", lambda min_days: count)
    assert similarity.trader_similarity(realized, blocks=1).first()["common_days"] == 3


def test_similarity_blocks_do_not_change_pairs(spark, odd_dir):
    realized = prep.load(spark, odd_dir).realized
    one = sorted(map(tuple, similarity.trader_similarity(realized, blocks=1).collect()))
    many = sorted(map(tuple, similarity.trader_similarity(realized, blocks=5).collect()))
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert a[:3] == b[:3]
        assert (a[3] is None and b[3] is None) or math.isclose(a[3], b[3], rel_tol=1e-9, abs_tol=1e-12)


def test_merge_empties_a_fully_cancelled_bucket(spark, tmp_path):
    import datetime as dt

    from regimeflow.sources.tables import AMENDMENTS_SCHEMA, TRADE_FILLS_SCHEMA

    # Two made-up fills in a table of one bucket; both are cancelled.
    fills = spark.createDataFrame(
        [("a", "X", 1.0, 1.0, 1.0, "BUY", "01-01-2024 00:00", 0.0, "Open Long", 0.0, "0x0", 1, True, 0.1, t, dt.datetime(2024, 1, 1))
         for t in (1, 2)],
        TRADE_FILLS_SCHEMA,
    )
    table = str(tmp_path / "trades")
    maintenance.create_trade_table(fills, table, buckets=1)
    cancels = spark.createDataFrame(
        [(10 + t, t, dt.datetime(2024, 2, 1), "cancel", None, None, None) for t in (1, 2)], AMENDMENTS_SCHEMA
    )
    merged = maintenance.fill_amendment_merge(spark, table, cancels, str(tmp_path / "report"), buckets=1)
    assert merged.count() == 0


def test_randomization_tells_effect_from_chance(spark):
    """Labels that explain the values are never beaten by random ones; labels dealt
    in turn often are."""
    regimes = F.array(*map(F.lit, REGIMES))
    for net_pnl, exceed in [(F.col("id") % 5, lambda n: n == 0), (F.floor(F.col("id") / 5) % 7, lambda n: n > 150)]:
        rows = spark.range(0, 3_500, 1, 2).select(
            F.get(regimes, (F.col("id") % 5).cast("int")).alias("sentiment"),
            (net_pnl + F.rand(1) / 100).cast("double").alias("net_pnl"),
        )
        found = significance.permutation_anova(spark, rows, permutations=200).first()
        assert found["f_statistic"] > 0 and found["permutations"] == 200
        assert exceed(found["exceed"])
        assert found["p_value"] == (1 + found["exceed"]) / 201


def test_randomization_needs_all_regimes(spark):
    rows = spark.createDataFrame([("Fear", 1.0), ("Fear", 2.0), ("Greed", 3.0), ("Greed", None)], "sentiment string, net_pnl double")
    found = significance.permutation_anova(spark, rows).first()
    assert (found["f_statistic"], found["permutations"], found["p_value"]) == (None, 0, None)


def test_bootstrap_over_several_batches(spark):
    """More rows than one Arrow batch in a single task; intervals hold the mean."""
    rows = spark.range(0, 25_000, 1, 1).select(
        F.when(F.col("id") % 2 == 0, "Fear").otherwise("Greed").alias("sentiment"),
        F.when(F.col("id") % 3 == 0, "BUY").otherwise("SELL").alias("side"),
        (F.col("id") % 101 - 20).cast("double").alias("net_pnl"),
    )
    found = significance.bootstrap_strategy_interval(spark, rows).collect()
    assert sum(r["trades"] for r in found) == 25_000
    assert all(r["ci_lo"] <= r["avg_net_pnl"] <= r["ci_hi"] for r in found)


def test_cancelled_fills_stay_known(spark, small_dir, tmp_path):
    """The report of unknown fills is the same after one run and after two."""
    table, report = str(tmp_path / "trades"), str(tmp_path / "unmatched")
    maintenance.create_trade_table(tables.read_trade_fills(spark, small_dir), table)
    amendments = tables.read_fill_amendments(spark, small_dir)
    known = tables.read_trade_fills(spark, small_dir).select("trade_id")
    want = sorted(r["amendment_id"] for r in amendments.join(known, "trade_id", "left_anti").collect())
    for _ in range(2):
        maintenance.fill_amendment_merge(spark, table, amendments, report)
        assert sorted(r["amendment_id"] for r in spark.read.parquet(report).collect()) == want


def test_merge_writes_little_beside_the_table(spark, small_dir, tmp_path, monkeypatch):
    """What a merge writes on its way is not larger than the table."""
    work, table = tmp_path / "work", tmp_path / "trades"
    monkeypatch.setattr(maintenance, "run_dir", lambda *_: str(work), raising=False)
    checkpoints = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    size = lambda folder: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    maintenance.create_trade_table(tables.read_trade_fills(spark, small_dir), str(table))
    amendments = tables.read_fill_amendments(spark, small_dir)
    maintenance.fill_amendment_merge(spark, str(table), amendments, str(tmp_path / "report"))
    assert size(work) + size(tmp_path / "checkpoints") < 1.5 * size(table)
    if checkpoints:
        spark.sparkContext.setCheckpointDir(checkpoints.rsplit("/", 1)[0])


def test_merge_stages_corrections_only(spark, small_dir, tmp_path, monkeypatch):
    """No copy of the table is written on the way to its new contents."""
    work, table = tmp_path / "work", str(tmp_path / "trades")
    monkeypatch.setattr(maintenance, "run_dir", lambda *_: str(work))
    maintenance.create_trade_table(tables.read_trade_fills(spark, small_dir), table)
    folds = maintenance.fold_amendments(tables.read_fill_amendments(spark, small_dir))
    maintenance.apply_folds(spark, table, folds)
    staged = sum(spark.read.parquet(str(folder)).count() for folder in work.iterdir())
    assert 0 < staged <= 2 * folds.count() < spark.read.parquet(table).count()


def test_merge_rewrites_changed_buckets_only(spark, small_dir, tmp_path):
    """A rerun writes no file of the table again; one new value, even another zero, only its bucket's."""
    table = tmp_path / "trades"
    files = lambda: {f.relative_to(table) for f in table.rglob("*.parquet")}
    maintenance.create_trade_table(tables.read_trade_fills(spark, small_dir), str(table))
    folds = maintenance.fold_amendments(tables.read_fill_amendments(spark, small_dir))
    first, reports = files(), []
    for _ in range(2):
        reports.append(sorted(r["trade_id"] for r in maintenance.apply_folds(spark, str(table), folds).collect()))
        merged, first = first, files()
    assert first == merged and reports[0] == reports[1]
    fill = maintenance.read_trade_table(spark, str(table)).first()["trade_id"]
    for zero in (0.0, -0.0):
        before = files()
        one = spark.createDataFrame([(fill, False, zero, zero)], "trade_id long, cancelled boolean, new_pnl double, new_fee double")
        maintenance.apply_folds(spark, str(table), one)
        assert len({f.parts[0] for f in before ^ files()}) == 1
        got = maintenance.read_trade_table(spark, str(table)).where(F.col("trade_id") == fill).first()
        assert str(got["closed_pnl"]) == str(got["fee"]) == str(zero)


def test_merge_of_odd_ids(spark, tmp_path):
    """Rows made up for the test: fills without an id or with the same one, and
    corrections without an id, of an unknown fill, or of nothing at all."""
    table = str(tmp_path / "trades")
    ids = spark.createDataFrame([(None,), (1,), (1,), (2,)], "trade_id long")
    fills = ids.select(
        *[F.col(f.name) if f.name == "trade_id" else F.lit(None).cast(f.dataType).alias(f.name) for f in tables.TRADE_FILLS_SCHEMA],
        F.lit(False).alias("cancelled"),
        maintenance.trade_bucket().alias("bucket"),
    )
    fills.select(*maintenance.MERGED_COLUMNS, "cancelled", "bucket").write.partitionBy("bucket").parquet(table)
    folds = spark.createDataFrame(
        [(None, True, None, None), (1, False, 5.0, None), (2, None, None, None), (9, False, 1.0, 1.0)],
        "trade_id long, cancelled boolean, new_pnl double, new_fee double",
    )
    for some, unknown in [(folds, {None, 9}), (folds, {None, 9}), (folds.limit(0), set())]:
        unmatched = maintenance.apply_folds(spark, table, some)
        assert unmatched.columns == ["trade_id", "cancel", "new_pnl", "new_fee"]
        assert {r["trade_id"] for r in unmatched.collect()} == unknown
        merged = maintenance.read_trade_table(spark, table).select("trade_id", "closed_pnl", "fee").collect()
        assert sorted(map(tuple, merged), key=str) == [(1, 5.0, None), (1, 5.0, None), (2, None, None), (None, None, None)]


def test_wall_clock_with_line_break_is_null(spark):
    got = spark.createDataFrame([("30-01-2024 00:10\n",), ("30-01-2024 00:10",)], "t string")
    assert [r[0] is None for r in got.select(parse_day_first_wallclock("t")).collect()] == [True, False]
