"""Input overview and data-quality checks.

The checks aggregate first and join afterwards: per-day index multiplicities
and per-day trade counts are small relations, so coverage figures never need
the trade table joined to anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import realized_flag, parse_day_first_wallclock
from regimeflow.operators.relations import domain, ordered_small
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.schema import REGIMES



def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Side by side columns of two one-row aggregates."""
    return left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one").drop("_one")


def dataset_overview(index: DataFrame, trades: DataFrame) -> DataFrame:
    """Input sizes, and how many trades the index covers under a left join
    on day (repeated index dates multiply rows, as the join would)."""
    idx = index.agg(
        F.count(F.lit(1)).alias("index_days"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    sizes = trades.agg(
        F.count(F.lit(1)).alias("trades"),
        F.count_if(realized_flag()).alias("realized_trades"),
        F.count_distinct("account").alias("accounts"),
        F.count_distinct("coin").alias("coins"),
    )
    per_day_index = index.groupBy("date").agg(F.count(F.lit(1)).alias("_k"), F.count("sentiment").alias("_ks"))
    per_day_trades = trades.groupBy("date").agg(F.count(F.lit(1)).alias("_n"), F.count_if(realized_flag()).alias("_nr"))
    joined = per_day_trades.join(per_day_index, "date", "left")
    k, ks = F.coalesce("_k", F.lit(1)), F.coalesce("_ks", F.lit(0))
    cover = joined.agg(
        F.coalesce(F.sum(F.col("_n") * k), F.lit(0)).cast("long").alias("joined_trades"),
        F.coalesce(F.sum(F.col("_nr") * k), F.lit(0)).cast("long").alias("joined_realized"),
        F.sum(F.col("_n") * ks).alias("_tagged"),
        F.sum(F.col("_nr") * ks).alias("_tagged_realized"),
    )
    cover = cover.select(
        "joined_trades",
        "joined_realized",
        F.try_divide(100.0 * F.col("_tagged"), F.col("joined_trades")).alias("coverage_pct"),
        F.try_divide(100.0 * F.col("_tagged_realized"), F.col("joined_realized")).alias("realized_coverage_pct"),
    )
    return _one_row_join(_one_row_join(idx, sizes), cover)


DATASET_OVERVIEW_SQL = CLEAN_RELATIONS_SQL + """,
j AS (SELECT t.closed_pnl, i.sentiment FROM clean_trades t LEFT JOIN clean_index i ON i.date = t.date)
SELECT (SELECT count(*) FROM clean_index) AS index_days,
       (SELECT min(date) FROM clean_index) AS first_date,
       (SELECT max(date) FROM clean_index) AS last_date,
       (SELECT count(*) FROM clean_trades) AS trades,
       (SELECT count(*) FROM realized) AS realized_trades,
       (SELECT count(DISTINCT account) FROM clean_trades) AS accounts,
       (SELECT count(DISTINCT coin) FROM clean_trades) AS coins,
       (SELECT count(*) FROM j) AS joined_trades,
       (SELECT count(*) FROM j WHERE closed_pnl IS DISTINCT FROM 0) AS joined_realized,
       (SELECT 100.0 * count(sentiment) / nullif(count(*), 0) FROM j) AS coverage_pct,
       (SELECT 100.0 * count(sentiment) / nullif(count(*), 0) FROM j WHERE closed_pnl IS DISTINCT FROM 0) AS realized_coverage_pct
"""


def fill_checks() -> list[tuple[str, F.Column]]:
    """Checks of a raw trade row, in report order: (reason, failing condition)."""
    return [
        ("bad_time", parse_day_first_wallclock("ts_ist").isNull()),
        ("bad_side", ~F.coalesce(F.col("side").isin("BUY", "SELL"), F.lit(False))),
        ("missing_direction", F.col("direction").isNull()),
        ("missing_pnl", F.col("closed_pnl").isNull() | F.isnan("closed_pnl")),
        ("missing_fee", F.col("fee").isNull() | F.isnan("fee")),
        ("missing_size", ~F.coalesce((F.col("size_usd") > 0) & ~F.isnan("size_usd"), F.lit(False))),
    ]


def with_failed_checks(raw: DataFrame) -> DataFrame:
    """Raw rows plus ``reasons``: the names of the checks each row fails."""
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in fill_checks()]), lambda r: r.isNotNull()
    )
    return raw.withColumn("reasons", reasons)


def split_fills(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing rows unchanged to ``clean_path`` and failing rows with
    their reasons to ``quarantine_path``. The rows are read twice: keeping them
    between the writes would cost another write and read."""
    checked = with_failed_checks(raw)
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)


def failure_counts(spark: SparkSession, quarantine: DataFrame) -> DataFrame:
    """Rows failing each check (every check listed, 0 allowed)."""
    counts = quarantine.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("rows")
    )
    reasons = domain(spark, "reason", [name for name, _ in fill_checks()], "reason_order")
    out = ordered_small(reasons.join(counts, "reason", "left"), "reason_order")
    return out.select("reason", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"))


def fill_validation(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Check every raw trade row, set failing rows aside and count failures."""
    clean_path, quarantine_path = f"{out_dir}/clean", f"{out_dir}/quarantine"
    split_fills(raw, clean_path, quarantine_path)
    return failure_counts(spark, spark.read.parquet(quarantine_path))


FILL_VALIDATION_SQL = r"""
WITH checks AS (
  SELECT NOT coalesce(regexp_full_match(ts_ist, '\d{1,2}-\d{1,2}-\d{4} \d{1,2}:\d{1,2}')
                      AND try_strptime(ts_ist, '%d-%m-%Y %H:%M') IS NOT NULL, false) AS bad_time,
         NOT coalesce(side IN ('BUY', 'SELL'), false) AS bad_side,
         direction IS NULL AS missing_direction,
         closed_pnl IS NULL OR isnan(closed_pnl) AS missing_pnl,
         fee IS NULL OR isnan(fee) AS missing_fee,
         NOT coalesce(size_usd > 0 AND NOT isnan(size_usd), false) AS missing_size
  FROM trade_fills)
SELECT * FROM (VALUES
  ('bad_time', (SELECT count(*) FILTER (WHERE bad_time) FROM checks)),
  ('bad_side', (SELECT count(*) FILTER (WHERE bad_side) FROM checks)),
  ('missing_direction', (SELECT count(*) FILTER (WHERE missing_direction) FROM checks)),
  ('missing_pnl', (SELECT count(*) FILTER (WHERE missing_pnl) FROM checks)),
  ('missing_fee', (SELECT count(*) FILTER (WHERE missing_fee) FROM checks)),
  ('missing_size', (SELECT count(*) FILTER (WHERE missing_size) FROM checks))) v(reason, "rows")
"""


def index_validation(raw_index: DataFrame) -> DataFrame:
    """One row per date and problem: duplicate_date, missing_day,
    missing_value, bad_label."""
    idx = raw_index.select(
        F.to_date("index_date", "yyyy-MM-dd").alias("date"),
        "fg_value",
        "classification",
    )
    per_date = idx.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fg_value").isNull()).alias("null_values"),
        F.count_if(~F.coalesce(F.col("classification").isin(REGIMES), F.lit(False))).alias("bad_labels"),
    )
    problems = per_date.select(
        "date",
        F.filter(
            F.array(
                F.when(F.col("rows") > 1, F.lit("duplicate_date")),
                F.when(F.col("null_values") > 0, F.lit("missing_value")),
                F.when(F.col("bad_labels") > 0, F.lit("bad_label")),
            ),
            lambda p: p.isNotNull(),
        ).alias("problems"),
    ).select("date", F.explode("problems").alias("problem"))
    # The calendar between the first and last date: bounded by its length.
    span = idx.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    missing = calendar.join(per_date, "date", "left_anti").select("date", F.lit("missing_day").alias("problem"))
    return problems.unionByName(missing).orderBy("date", "problem")


INDEX_VALIDATION_SQL = """
WITH idx AS (SELECT CAST(strptime(index_date, '%Y-%m-%d') AS DATE) AS date, fg_value, classification FROM fear_greed_daily),
per_date AS (SELECT date, count(*) AS n, count(*) FILTER (WHERE fg_value IS NULL) AS nv,
                    count(*) FILTER (WHERE NOT coalesce(classification IN ('Extreme Fear', 'Fear', 'Neutral', 'Greed', 'Extreme Greed'), false)) AS nb
             FROM idx GROUP BY date),
cal AS (SELECT CAST(d AS DATE) AS date FROM range((SELECT min(date) FROM idx), (SELECT max(date) FROM idx) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT date, 'duplicate_date' AS problem FROM per_date WHERE n > 1
UNION ALL SELECT date, 'missing_value' FROM per_date WHERE nv > 0
UNION ALL SELECT date, 'bad_label' FROM per_date WHERE nb > 0
UNION ALL SELECT date, 'missing_day' FROM cal WHERE date NOT IN (SELECT date FROM per_date)
ORDER BY date, problem
"""


def duplicate_fill_report(raw: DataFrame) -> DataFrame:
    """trade_ids stored more than once, with the copy count."""
    return (
        raw.groupBy("trade_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("account").alias("account"), F.first("exec_time").alias("exec_time"))
        .where(F.col("copies") > 1)
        .orderBy("trade_id")
    )


DUPLICATE_FILL_REPORT_SQL = """
SELECT trade_id, CAST(count(*) AS BIGINT) AS copies, any_value(account) AS account, any_value(exec_time) AS exec_time
FROM trade_fills GROUP BY trade_id HAVING count(*) > 1 ORDER BY trade_id
"""


def account_spelling_check(raw: DataFrame) -> DataFrame:
    """Accounts written in more than one letter case: spellings, rows and
    rows not using the most frequent spelling."""
    per_spelling = raw.groupBy(F.lower("account").alias("_acct"), "account").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_spelling.groupBy("_acct")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("_n").alias("rows"),
            (F.sum("_n") - F.max("_n")).alias("minority_rows"),
        )
        .where(F.col("spellings") >= 2)
        .select(F.col("_acct").alias("account"), "spellings", "rows", "minority_rows")
        .orderBy("account")
    )


ACCOUNT_SPELLING_CHECK_SQL = """
WITH s AS (SELECT lower(account) AS acct, account, count(*) AS n FROM trade_fills GROUP BY ALL)
SELECT acct AS account, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS "rows",
       CAST(sum(n) - max(n) AS BIGINT) AS minority_rows
FROM s GROUP BY acct HAVING count(*) >= 2 ORDER BY account
"""

# Lateness bands: (name, upper bound in seconds, inclusive).
LATENESS_BANDS = [("up_to_1h", 3600.0), ("1h_to_1d", 86400.0), ("1d_to_7d", 7 * 86400.0)]


def late_fill_report(stored: DataFrame, block_rows: int = 1_000_000) -> DataFrame:
    """How late fills arrive relative to the newest fill stored before them.

    ``stored`` carries the storage position (``file_path``, ``row_index``).
    The running maximum of exec_time is computed in blocks of
    ``block_rows`` consecutive rows: a window inside each block, plus the
    maximum of all earlier blocks from a table with one row per block. No
    task sees more than one block.

    The block table grows with the log (one row per ``block_rows`` rows), so
    it is joined back without a broadcast hint: the rows are already hash
    partitioned by block for the in-block window, the join reuses that
    partitioning, and adaptive execution still broadcasts the block table
    when its measured size is small.
    """
    rows = stored.select("file_path", "row_index", "exec_time").withColumn(
        "_block", F.floor(F.col("row_index") / block_rows)
    )
    blocks = rows.groupBy("file_path", "_block").agg(F.max("exec_time").alias("_bmax"))
    earlier_blocks = Window.orderBy("file_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before_block", F.max("_bmax").over(earlier_blocks)).drop("_bmax")
    inside = Window.partitionBy("file_path", "_block").orderBy("row_index").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before_row", F.max("exec_time").over(inside))
    rows = rows.join(blocks, ["file_path", "_block"])
    newest = F.greatest("_before_block", "_before_row")
    lateness = (F.unix_micros(newest) - F.unix_micros("exec_time")) / 1e6
    late = rows.select(F.when(lateness > 0, lateness).alias("lateness"))
    band = F.when(F.col("lateness").isNull(), F.lit("on_time"))
    for name, upper in LATENESS_BANDS:
        band = band.when(F.col("lateness") <= upper, F.lit(name))
    band = band.otherwise(F.lit("over_7d"))
    agg = late.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("rows"), F.max("lateness").alias("max_lateness_s"))
    names = ["on_time"] + [b for b, _ in LATENESS_BANDS] + ["over_7d"]
    bands = domain(stored.sparkSession, "band", names, "band_order")
    out = ordered_small(bands.join(agg, "band", "left"), "band_order")
    return out.select("band", F.coalesce("rows", F.lit(0).cast("long")).alias("rows"), "max_lateness_s")
