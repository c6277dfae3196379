"""Restartable loading of trade-log files as they land in a folder.

The loader is a Structured Streaming query over the landing folder, run with
``availableNow``: each run picks up the files not yet recorded in its
checkpoint, appends them to the trade table through the exactly-once file
sink, and stops. The checkpoint's offset and commit logs record which files
were loaded, and the sink's own log records which output files belong to the
table, so a run stopped at any point is simply run again: no file is lost or
loaded twice, and partial output of an interrupted batch is never visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimeflow.sources.tables import TRADE_FILLS_SCHEMA


def load_new_files(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_batch: int = 100,
    stop_after_batches: int | None = None,
) -> None:
    """Append every landed file not loaded before to the table.

    ``stop_after_batches`` stops the run early (as an operator or a failure
    would); the next run resumes from the checkpoint.
    """
    stream = (
        spark.readStream.schema(TRADE_FILLS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(landing_dir)
    )
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start(table_dir).awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start(table_dir)
    try:
        while query.isActive:
            progress = query.lastProgress
            if progress is not None and (
                progress["batchId"] + 1 >= stop_after_batches or progress["numInputRows"] == 0
            ):
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The trade table as committed by the loader."""
    return spark.read.schema(TRADE_FILLS_SCHEMA).parquet(table_dir)
