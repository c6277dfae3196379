"""Readers, writers, restartable loading and plan properties."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from regimeflow import jobs
from regimeflow.plans import maintenance, prepare, quality, regimes, report
from regimeflow.sources import landing, sinks, tables

# The two CSV exports below are made up for the test. The index has a label
# in the wrong case; the fill export carries an extra Note column, an
# unpadded time, a missing direction and PnL, and an impossible date.
INDEX_CSV = """date,value,classification
2024-01-31,30,Fear
2024-01-30,10,Extreme Fear
2024-02-01,50,Neutral
2024-02-02,70,Greed
2024-02-04,90,Extreme Greed
2024-02-05,55,greed
"""

TRADES_CSV = """Note,Account,Coin,Size USD,Side,Timestamp IST,Direction,Closed PnL,Fee
no zone shift,a,BTC,1000,BUY,30-01-2024 00:10,Open Long,0,1
last minute of day,a,BTC,1100,SELL,30-01-2024 23:59,Close Long,101,1
plain loss,b,ETH,500,BUY,30-01-2024 09:00,Close Short,-49,1
fee turns gain to loss,b,ETH,200,SELL,31-01-2024 09:30,Close Long,0.5,1
net zero and not a Close,a,SOL,300,SELL,31-01-2024 10:00,Other,2,2
regime with no realized trade,c,BTC,400,SELL,01-02-2024 12:00,Open Short,0,0.5
unpadded time and upper clip,a,BTC,9000,SELL,2-2-2024 3:05,Close Long,2002,2
negative fee,b,ETH,600,BUY,02-02-2024 15:00,Close Short,9,-1
null direction and pnl,c,SOL,50,BUY,02-02-2024 19:00,,,1
one-row group and lower clip,c,BTC,700,BUY,04-02-2024 18:00,Close Short,-799,1
day missing from index,a,BTC,100,SELL,03-02-2024 08:00,Close Long,5,1
label outside the domain,a,BTC,100,SELL,05-02-2024 08:00,Close Long,5,1
impossible date,b,ETH,100,SELL,31-02-2024 08:00,Close Long,5,1
"""


@pytest.fixture()
def csv_inputs(spark, tmp_path):
    (tmp_path / "index.csv").write_text(INDEX_CSV)
    (tmp_path / "trades.csv").write_text(TRADES_CSV)
    return (
        tables.read_fear_greed_csv(spark, str(tmp_path / "index.csv")),
        tables.read_trade_fills_csv(spark, str(tmp_path / "trades.csv")),
    )


def test_csv_exports_read_by_header_name(spark, csv_inputs):
    p = prepare.prepare(*csv_inputs)
    assert (p.trades.count(), p.realized.count(), p.tagged.count(), p.tagged_realized.count()) == (13, 11, 10, 8)
    greed = [r for r in regimes.pnl_by_sentiment(spark, p.tagged_realized).collect() if r["sentiment"] == "Greed"][0]
    assert (greed["trades"], greed["total_pnl"], greed["median_pnl"]) == (2, 2010.0, 1005.0)


# Values made up for the test: what a comma-separated file easily spoils.
HARD_VALUES = [
    "a,b", 'a"b', '"q"', '""', " lead", "trail ", "  ", "a\nb", "a\r\nb", "\n", "x\\", '\\"', "#c", "é", " NA ", "na", "NAN", "-", None,
]


def test_text_comes_back_from_files_unchanged(spark, tmp_path):
    rows = [(str(n), value, value) for n, value in enumerate(HARD_VALUES)]
    sinks.write_table(spark.createDataFrame(rows, "n string, a string, b string"), str(tmp_path / "t"), ["n", "first one", "b"])
    back = sinks.read_table(spark, str(tmp_path / "t"))
    assert back.columns == ["n", "first one", "b"] and sorted(map(tuple, back.collect())) == sorted(rows)


def test_only_exact_missing_words_are_null(spark, tmp_path):
    values = HARD_VALUES + tables.MISSING_TOKENS
    rows = [(value, n / 3) for n, value in enumerate(values)]
    file = spark.createDataFrame(rows, "Coin string, Fee double").withColumn("Note", F.lit("further column"))
    sinks.write_table(file.select("Note", "Fee", "Coin"), str(tmp_path / "t"))
    got = {r.fee: r.coin for r in tables.read_trade_fills_csv(spark, str(tmp_path / "t")).collect()}
    assert got == {n / 3: value if n < len(HARD_VALUES) else None for n, value in enumerate(values)}
    # Numbers made up for the test, with every missing word in a number column.
    (tmp_path / "n.csv").write_text("Fee\n" + "\n".join(f'"{w}"' for w in ["1e-3", *tables.MISSING_TOKENS]) + "\n")
    fees = [r.fee for r in tables.read_trade_fills_csv(spark, str(tmp_path / "n.csv")).collect()]
    assert fees == [0.001] + [None] * len(tables.MISSING_TOKENS)


def test_report_fails_before_writing_on_bad_index_date(spark, csv_inputs, tmp_path):
    index, trades = csv_inputs
    bad = index.unionByName(spark.createDataFrame([("2024-02-30", 1, "Fear", 0)], tables.FEAR_GREED_SCHEMA))
    out = tmp_path / "report"
    with pytest.raises(ValueError):
        report.full_report_run(spark, bad, trades, str(out))
    assert not out.exists()


def test_report_writes_headers_and_findings(spark, csv_inputs, tmp_path):
    out = tmp_path / "report"
    counts = {r["output"]: r["rows"] for r in report.full_report_run(spark, *csv_inputs, str(out)).collect()}
    assert counts == {
        "volume_by_sentiment": 5, "pnl_by_sentiment": 5, "trader_profile": 3, "long_short_by_sentiment": 5,
        "statistical_tests": 3, "strategy_comparison": 4, "key_insights": 8,
    }
    header = spark.read.text(str(out / "long_short_ratio_by_sentiment")).first()["value"]
    assert header == "sentiment,Long,Close Long,Short,Close Short,Long_pct"
    lines = [r["value"] for r in spark.read.text(str(out / "key_insights")).collect()]
    assert lines[1].startswith("===") and lines[2].startswith("1. ")


def test_fill_validation_splits_every_row(spark, small_dir, tmp_path):
    raw = tables.read_trade_fills(spark, small_dir)
    counts = {r["reason"]: r["rows"] for r in quality.fill_validation(spark, raw, str(tmp_path)).collect()}
    assert list(counts) == ["bad_time", "bad_side", "missing_direction", "missing_pnl", "missing_fee", "missing_size"]
    clean = spark.read.parquet(str(tmp_path / "clean"))
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert clean.count() + quarantine.count() == raw.count()
    assert quarantine.where(F.size("reasons") == 0).count() == 0


def test_partitioned_write_round_trips(spark, small_dir, tmp_path):
    tagged = prepare.load(spark, small_dir).tagged
    path = str(tmp_path / "tagged")
    first = sorted(map(tuple, maintenance.write_tagged_partitions(tagged, path).collect()))
    second = sorted(map(tuple, maintenance.write_tagged_partitions(tagged, path).collect()))
    assert first == second
    back = spark.read.schema(tagged.schema).parquet(path).select(tagged.columns)
    assert back.exceptAll(tagged).count() == 0 and tagged.exceptAll(back).count() == 0


def test_loader_resumes_without_loss_or_repeats(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/trade_fills.parquet")
    landing_dir, table, ckpt = tmp_path / "landing", str(tmp_path / "table"), str(tmp_path / "ckpt")
    parts = raw.withColumn("_p", F.pmod(F.col("trade_id"), F.lit(4)))
    for i in range(4):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(str(landing_dir / f"part{i}"))
    # Flatten the four single-file folders into one landing folder.
    for i in range(4):
        folder = landing_dir / f"part{i}"
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.replace(folder / name, landing_dir / f"fills-{i}.parquet")
    landing.load_new_files(spark, str(landing_dir), table, ckpt, max_files_per_batch=1, stop_after_batches=1)
    landing.load_new_files(spark, str(landing_dir), table, ckpt, max_files_per_batch=1)
    landing.load_new_files(spark, str(landing_dir), table, ckpt)
    loaded = landing.read_loaded(spark, table)
    source = tables.read_trade_fills(spark, small_dir)
    assert loaded.count() == source.count()
    assert loaded.exceptAll(source).count() == 0 and source.exceptAll(loaded).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.pnl_by_sentiment(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, jobs.pnl_by_sentiment(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(one) == len(many)
    for a, b in zip(one, many):
        assert all(x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x)) for x, y in zip(a, b) if x is not None)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["tag_trades", "pnl_by_sentiment", "pnl_distribution", "trader_profile", "statistical_tests", "coin_preference",
     "weekday_sentiment_pnl", "account_drawdown", "asof_tag_trades", "late_fill_report"],
)
def test_plans_have_no_python_udf(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_tag_join_broadcasts_the_index(spark, small_dir):
    plan = physical_plan(jobs.tag_trades(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_quantiles_leave_the_trades_where_they_are(spark, small_dir):
    """Even if no table is small enough to be broadcast by its size."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    trades = prepare.load(spark, small_dir)
    tagged = prepare.tag_trades(trades.realized, trades.index)
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        values = tagged.select("sentiment", F.col("net_pnl").alias("v"))
        made = regimes.exact_quantiles(values, ["sentiment"], "v", [0.5], ["median"], most_groups=5)
        plan = physical_plan(made)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan and plan.count("BroadcastHashJoin") >= 3


def test_trade_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical_plan(jobs.hourly_activity(spark, small_dir))
    assert "ReadSchema: struct<ts_ist:string,closed_pnl:double,fee:double>" in plan
