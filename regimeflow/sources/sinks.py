"""Result sinks: delimited text tables with a header row, and text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Comma-separated text that keeps every value as it is: quotes are doubled inside
# quoted fields, and outer spaces and line breaks belong to the value.
CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

def write_table(df: DataFrame, path: str, header: list[str] | None = None, single_file: bool = True) -> None:
    """Write ``df`` as comma-separated text with a header row, replacing
    ``path``. ``header`` renames the columns positionally. Small results go
    to one file; large ones keep their partitions (each file has the header).
    NULL and empty text both become an empty field."""
    out = df.toDF(*header) if header else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A written table as text; empty fields are NULL."""
    return spark.read.options(**CSV_FORMAT, multiLine=True).csv(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as UTF-8 text in ``n`` order, one file."""
    lines.coalesce(1).sortWithinPartitions("n").select(F.col("line").cast("string")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path)
