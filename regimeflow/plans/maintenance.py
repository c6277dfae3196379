"""Keeping tables current: fill corrections, partitioned writes, index
publications.

The trade table is plain parquet, hash-bucketed by trade_id into a fixed
number of partitions. A merge reads only the buckets that corrections
touch and rewrites only those that they change, with dynamic partition overwrite: it
replaces a bucket's files once all new contents are written, so they can be read
until then.
Corrections are few beside the fills: up to a bound they go to every task, and
the fills are not shuffled. Cancelled fills stay in the table, marked, so that later corrections
still find them; readers do not see them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regimeflow.functions.columns import realized_flag
from regimeflow.plans.prepare import CLEAN_RELATIONS_SQL
from regimeflow.session import run_dir, shared_dir
from regimeflow.sources.tables import TRADE_FILLS_SCHEMA

TRADE_BUCKETS = 16

#: Corrected fills that still go to every task of a merge (about 100 MB); more are joined by a shuffle.
BROADCAST_FOLDS = 2_000_000
MERGED_COLUMNS = ["trade_id"] + [f.name for f in TRADE_FILLS_SCHEMA.fields if f.name != "trade_id"]


def trade_bucket(buckets: int = TRADE_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64("trade_id"), F.lit(buckets)).cast("int")


def create_trade_table(raw_fills: DataFrame, path: str, buckets: int = TRADE_BUCKETS) -> None:
    """One row per trade_id (copies of a fill are identical), bucketed."""
    table = raw_fills.dropDuplicates(["trade_id"]).select(*MERGED_COLUMNS, F.lit(False).alias("cancelled"))
    table = table.withColumn("bucket", trade_bucket(buckets)).hint("rebalance", "bucket")
    table.write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_trade_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where(~F.col("cancelled")).select(MERGED_COLUMNS)


def fold_amendments(amendments: DataFrame, *within: str) -> DataFrame:
    """The net effect of all corrections of each fill (and of each value of the
    columns ``within``), independent of their arrival order: cancelled when any correction cancels it; otherwise the
    last non-NULL closed PnL and fee in (amended_at, amendment_id) order.
    Re-delivered rows change nothing, since every part is idempotent."""
    key = F.struct("amended_at", "amendment_id")
    update = F.col("action") == "update"
    return amendments.groupBy("trade_id", *within).agg(
        F.max(F.col("action") == "cancel").alias("cancelled"),
        F.max_by("closed_pnl", F.when(update & F.col("closed_pnl").isNotNull(), key)).alias("new_pnl"),
        F.max_by("fee", F.when(update & F.col("fee").isNotNull(), key)).alias("new_fee"),
    )


def apply_folds(
    spark: SparkSession, table_path: str, folds: DataFrame, buckets: int = TRADE_BUCKETS
) -> DataFrame:
    """Merge folded corrections into the bucketed trade table in place and
    return the folds whose trade_id is not in the table.

    The folds carry final values, so applying them again (a rerun, or a
    replayed stream batch) changes nothing, and no file is written again.
    """
    work = run_dir(spark, "merge")
    folds = folds.withColumnRenamed("cancelled", "cancel")
    folds.write.parquet(f"{work}/folds")
    folds = spark.read.parquet(f"{work}/folds")
    few = folds.count() <= BROADCAST_FOLDS
    touched = [r[0] for r in folds.select(trade_bucket(buckets)).distinct().collect()]  # at most `buckets` values
    table = spark.read.parquet(table_path)
    current = table.where(F.col("bucket").isin(touched)) if touched else table.limit(0)
    corrections = F.broadcast(folds) if few else folds
    values = {
        "closed_pnl": F.coalesce("new_pnl", "closed_pnl"),
        "fee": F.coalesce("new_fee", "fee"),
        "cancelled": F.col("cancelled") | F.coalesce("cancel", F.lit(False)),
    }
    # Compared as text, since -0.0 equals 0.0.
    kept = [new.cast("string").eqNullSafe(F.col(name).cast("string")) for name, new in values.items()]
    known = current.join(corrections, "trade_id").select("trade_id", "bucket", (~(kept[0] & kept[1] & kept[2])).alias("changed"))
    known.write.parquet(f"{work}/known")  # before the files that it is read from are replaced
    known = spark.read.schema(known.schema).parquet(f"{work}/known")
    changed = [r[0] for r in known.where("changed").select("bucket").distinct().collect()]
    if changed:
        merged = table.where(F.col("bucket").isin(changed)).join(corrections, "trade_id", "left").withColumns(values)
        merged = merged.select(*MERGED_COLUMNS, "cancelled", "bucket")
        if not few:
            merged = merged.hint("rebalance", "bucket")  # the join has dealt each bucket over all tasks
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(table_path)
        )
    return folds.join(known.select("trade_id"), "trade_id", "left_anti")


def fill_amendment_merge(
    spark: SparkSession, table_path: str, amendments: DataFrame, report_path: str, buckets: int = TRADE_BUCKETS
) -> DataFrame:
    """Apply all corrections to the trade table, report the ones naming an
    unknown fill, and return the merged table."""
    unmatched = apply_folds(spark, table_path, fold_amendments(amendments), buckets)
    reported = amendments.join(unmatched.select("trade_id"), "trade_id", "left_semi")
    reported.write.mode("overwrite").parquet(report_path)
    return read_trade_table(spark, table_path)


def write_tagged_partitions(tagged: DataFrame, path: str) -> DataFrame:
    """Write tagged trades partitioned by month and regime, replacing only
    the partitions written, and return rows and realized rows per written
    partition as read back from the table."""
    (
        tagged.hint("rebalance", "month", "sentiment")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "sentiment")
        .parquet(path)
    )
    written = tagged.select("month", "sentiment").distinct()
    back = tagged.sparkSession.read.schema(tagged.schema).parquet(path)
    counts = back.groupBy("month", "sentiment").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(realized_flag()).alias("realized")
    )
    return counts.join(written, ["month", "sentiment"], "left_semi").orderBy("month", "sentiment")


def upsert_index_publication(spark: SparkSession, table_path: str, publication: DataFrame, published_at: str) -> DataFrame:
    """Merge one publication of the daily index over the days it covers.

    The current table keeps one row per date. A publication replaces every
    date it covers; within a publication, a date given twice keeps the last
    of its rows in (fg_value, classification) order so the merge is
    deterministic. Dates it does not cover are kept. Returns the new table.
    """
    shared_dir(spark)
    pub = publication.select(
        F.to_date("index_date", "yyyy-MM-dd").alias("date"), "fg_value", "classification",
        F.lit(published_at).alias("published_at"),
    )
    latest = Window.partitionBy("date").orderBy(F.col("fg_value").desc_nulls_last(), F.col("classification").desc_nulls_last())
    pub = pub.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1).drop("_r")
    try:
        current = spark.read.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        current = pub.limit(0)
    kept = current.join(pub.select("date"), "date", "left_anti")
    merged = kept.unionByName(pub).checkpoint()
    merged.repartition(1).write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


# Reference SQL (DuckDB) of the merged trade table.
CORRECTED_FILLS_CTE = """
f AS (SELECT DISTINCT ON (trade_id) * FROM trade_fills),
a0 AS (SELECT DISTINCT ON (amendment_id) * FROM fill_amendments),
fold AS (
  SELECT trade_id, bool_or(action = 'cancel') AS cancelled,
         last(closed_pnl ORDER BY amended_at, amendment_id) FILTER (WHERE action = 'update' AND closed_pnl IS NOT NULL) AS new_pnl,
         last(fee ORDER BY amended_at, amendment_id) FILTER (WHERE action = 'update' AND fee IS NOT NULL) AS new_fee
  FROM a0 GROUP BY trade_id),
corrected AS (
  SELECT f.trade_id, f.account, f.coin, f.exec_price, f.size_tokens, f.size_usd, f.side, f.ts_ist, f.start_position,
         f.direction, coalesce(fold.new_pnl, f.closed_pnl) AS closed_pnl, f.tx_hash, f.order_id, f.crossed,
         coalesce(fold.new_fee, f.fee) AS fee, f.exec_time
  FROM f LEFT JOIN fold USING (trade_id)
  WHERE NOT coalesce(fold.cancelled, false))
"""
FILL_AMENDMENT_MERGE_SQL = "WITH" + CORRECTED_FILLS_CTE + "SELECT * FROM corrected"

TAGGED_TRADE_TABLE_WRITE_SQL = CLEAN_RELATIONS_SQL + """
SELECT month, sentiment, CAST(count(*) AS BIGINT) AS "rows",
       CAST(count(*) FILTER (WHERE closed_pnl IS DISTINCT FROM 0) AS BIGINT) AS realized
FROM tagged GROUP BY month, sentiment ORDER BY month, sentiment
"""
