"""Structured Streaming versions of the incremental jobs.

Fills (or corrections) arrive as files in a landing folder and are read with
the file source, ``maxFilesPerTrigger`` files per micro-batch. Rows arrive
out of event-time order, some weeks late, and none may be dropped, so no
query here sets a watermark that would discard late rows:

* stateless jobs (tagging) append through the exactly-once file sink;
* aggregates over a bounded key set (five regimes) keep Spark state and
  rewrite a small result table after each batch;
* windowed aggregates (per account and day, per coin and hour) keep Spark
  state per window and emit the updated windows of each batch; the sink
  stores them as versions keyed by batch id, so a replayed batch rewrites
  the same files, and readers take each window's newest version;
* de-duplication keeps the set of seen trade ids in state;
* corrections are folded per fill in state (order-independent) and merged
  into the bucketed trade table.

Every query checkpoints to a folder the caller names, so a restart resumes
without losing or repeating rows. Queries with state start under ``state_settings``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regimeflow.functions.columns import nan_to_null, realized_flag, sum_or_zero, win_rate, utc_day
from regimeflow.plans import maintenance
from regimeflow.plans.prepare import clean_trades, labelled_index, realized_trades, tag_trades
from regimeflow.sources.tables import AMENDMENTS_SCHEMA, TRADE_FILLS_SCHEMA

#: Partitions of a stream's state on a small cluster; a larger one gets two for each core.
STATE_PARTITIONS = 24


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings for a query with state that is started inside.

    State is kept in RocksDB, on disk, since it outgrows the heap. Every load
    opens and stores each of its partitions, even empty ones, so there are no more
    than the cores can use (nor than the session's shuffle partitions). A query
    that resumes from a checkpoint keeps the settings it was first started with.
    """
    partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism),
    )
    wanted = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    before = {name: spark.conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def fill_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(TRADE_FILLS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def amendment_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(AMENDMENTS_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_tag_trades(fills: DataFrame, index: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Clean arriving fills, tag them with the static index by day, and
    append the tagged rows to a parquet table."""
    tagged = tag_trades(clean_trades(fills), index)
    return (
        tagged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table_dir)
    )


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(path)

    return write


def stream_pnl_by_sentiment(fills: DataFrame, index: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Running net PnL statistics per regime over tagged realized fills.

    State is one aggregation buffer per regime (five keys), so complete
    output mode rewrites a five-row table after every batch.
    """
    tagged = tag_trades(realized_trades(clean_trades(fills)), index)
    x = F.col("net_pnl")
    stats = tagged.groupBy("sentiment").agg(
        F.count(x).alias("trades"),
        sum_or_zero(x).alias("total_pnl"),
        F.avg(x).alias("mean_pnl"),
        F.stddev_samp(x).alias("std_pnl"),
        win_rate(x).alias("win_rate"),
        F.max(x).alias("max_win"),
        F.min(x).alias("max_loss"),
    )
    with state_settings(fills.sparkSession):
        return (
            stats.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_overwrite_table(table_dir))
            .trigger(availableNow=True)
            .start()
        )


def _append_versions(path: str):
    """Store each batch's updated rows under ``batch_id=<id>``; a replayed
    batch overwrites its own folder with the same rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of every key in a versioned result table."""
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def stream_daily_account_pnl(fills: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Fills, net realized PnL and USD volume per account and UTC day,
    updated as late rows arrive."""
    pnl, fee = nan_to_null("closed_pnl"), nan_to_null("fee")
    counted = F.when(realized_flag() & pnl.isNotNull() & fee.isNotNull(), pnl - fee)
    agg = fills.groupBy("account", F.window("exec_time", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("fills"),
        sum_or_zero(counted).alias("net_pnl"),
        sum_or_zero(nan_to_null("size_usd")).alias("volume_usd"),
    )
    out = agg.select("account", utc_day("w.start").alias("day"), "fills", "net_pnl", "volume_usd")
    with state_settings(fills.sparkSession):
        return (
            out.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_append_versions(table_dir))
            .trigger(availableNow=True)
            .start()
        )


def stream_hourly_coin_volume(fills: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Fills, USD volume and buy fills per coin and UTC hour, updated as
    late rows arrive."""
    agg = fills.where(F.col("coin").isNotNull()).groupBy("coin", F.window("exec_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("fills"),
        sum_or_zero(nan_to_null("size_usd")).alias("volume_usd"),
        F.count_if(F.col("side") == "BUY").alias("buy_fills"),
    )
    out = agg.select("coin", F.col("w.start").alias("window_start"), "fills", "volume_usd", "buy_fills")
    with state_settings(fills.sparkSession):
        return (
            out.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(_append_versions(table_dir))
            .trigger(availableNow=True)
            .start()
        )


def stream_dedup_fills(fills: DataFrame, table_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append the first arrival of every trade id; later copies are dropped
    however late they come (the seen ids live in state)."""
    with state_settings(fills.sparkSession):
        return (
            fills.dropDuplicates(["trade_id"])
            .writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_dir)
            .outputMode("append")
            .trigger(availableNow=True)
            .start(table_dir)
        )


def stream_amendment_upsert(
    spark: SparkSession, amendments: DataFrame, table_path: str, report_dir: str, checkpoint_dir: str
) -> StreamingQuery:
    """Fold arriving corrections per fill in state and merge each batch's
    updated folds into the bucketed trade table; corrections naming an
    unknown fill are reported per batch."""
    folds = maintenance.fold_amendments(amendments)

    def merge(batch: DataFrame, batch_id: int) -> None:
        unmatched = maintenance.apply_folds(spark, table_path, batch)
        unmatched.write.mode("overwrite").parquet(f"{report_dir}/batch_id={batch_id}")

    with state_settings(spark):
        return (
            folds.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_dir)
            .foreachBatch(merge)
            .trigger(availableNow=True)
            .start()
        )
