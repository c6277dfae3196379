"""Readers for the three raw tables.

Columns are always chosen by name, never by position, so extra or reordered
columns in the delivered files do no harm. Parquet keeps its own types; CSV
exports are read as text, the usual missing-value tokens become NULL and the
columns are cast to the documented types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regimeflow.schema import AMENDMENTS_TABLE, FEAR_GREED_TABLE, TRADE_FILLS_TABLE
from regimeflow.sources.sinks import read_table

FEAR_GREED_SCHEMA = T.StructType(
    [
        T.StructField("index_date", T.StringType()),
        T.StructField("fg_value", T.IntegerType()),
        T.StructField("classification", T.StringType()),
        T.StructField("epoch_s", T.LongType()),
    ]
)

TRADE_FILLS_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("exec_price", T.DoubleType()),
        T.StructField("size_tokens", T.DoubleType()),
        T.StructField("size_usd", T.DoubleType()),
        T.StructField("side", T.StringType()),
        T.StructField("ts_ist", T.StringType()),
        T.StructField("start_position", T.DoubleType()),
        T.StructField("direction", T.StringType()),
        T.StructField("closed_pnl", T.DoubleType()),
        T.StructField("tx_hash", T.StringType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("crossed", T.BooleanType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("exec_time", T.TimestampType()),
    ]
)

AMENDMENTS_SCHEMA = T.StructType(
    [
        T.StructField("amendment_id", T.LongType()),
        T.StructField("trade_id", T.LongType()),
        T.StructField("amended_at", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("closed_pnl", T.DoubleType()),
        T.StructField("fee", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)

# Text a CSV export uses for a missing value.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _select_by_name(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a parquet table and keep the schema's columns, by name."""
    return _select_by_name(spark.read.parquet(path), schema)


def read_fear_greed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, FEAR_GREED_TABLE), FEAR_GREED_SCHEMA)


def read_trade_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, TRADE_FILLS_TABLE), TRADE_FILLS_SCHEMA)


def read_fill_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, AMENDMENTS_TABLE), AMENDMENTS_SCHEMA)


def read_trade_fills_in_stored_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """trade_fills with its storage position: ``file_path`` and ``row_index``.

    The position comes from the parquet reader's metadata, so it does not
    depend on how the scan is split into partitions.
    """
    raw = spark.read.parquet(table_path(data_dir, TRADE_FILLS_TABLE))
    return raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRADE_FILLS_SCHEMA.fields],
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    )


def read_csv_export(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header_names: dict[str, str] | None = None,
) -> DataFrame:
    """Read a CSV export whose header names the columns.

    Every field is read as text and then bound by header name (``header_names``
    maps a header to a schema column when they differ); headers that the schema
    does not name are ignored, columns without a header are NULL. A field that is
    exactly one of the missing-value tokens is NULL, in text columns too; any
    other text stays as it is, with its quotes, line breaks and outer spaces. A
    number that cannot be read fails the job. Since a value may contain line
    breaks, one file is read by one task: large exports should come in many.
    """
    raw = read_table(spark, path)
    renames = header_names or {}
    by_target = {renames.get(h, h): h for h in raw.columns}
    cols = []
    for f in schema.fields:
        if f.name in by_target:
            src = F.col(f"`{by_target[f.name]}`")
            cols.append(F.when(~src.isin(MISSING_TOKENS), src).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(cols)


# Header names of the delivered CSV exports, mapped to the raw column names.
INDEX_CSV_HEADERS = {"date": "index_date", "value": "fg_value", "classification": "classification"}
TRADES_CSV_HEADERS = {
    "Account": "account",
    "Coin": "coin",
    "Size USD": "size_usd",
    "Side": "side",
    "Timestamp IST": "ts_ist",
    "Direction": "direction",
    "Closed PnL": "closed_pnl",
    "Fee": "fee",
}


def read_fear_greed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The index as a CSV export (``date,value,classification``)."""
    return read_csv_export(spark, path, FEAR_GREED_SCHEMA, INDEX_CSV_HEADERS)


def read_trade_fills_csv(spark: SparkSession, path: str) -> DataFrame:
    """The fill log as a CSV export with the venue's header names; columns
    the export lacks are NULL."""
    return read_csv_export(spark, path, TRADE_FILLS_SCHEMA, TRADES_CSV_HEADERS)
