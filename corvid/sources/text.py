"""Text line sources and sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.functions.text import json_quote


def write_lines(df: DataFrame, column: str | Column, path: str, order: list[Column] | None = None) -> None:
    """Write one text line per row.

    With ``order`` the rows are range-partitioned and sorted first, so the part files
    read in name order give the lines in that order (a hot key may span several files,
    but stays contiguous).
    """
    col = F.col(column) if isinstance(column, str) else column
    out = df
    if order:
        out = out.repartitionByRange(*order).sortWithinPartitions(*order)
    out.select(col.alias("value")).write.mode("overwrite").text(path)


def keyed_line(key: str | Column, value: str | Column) -> Column:
    """``"key"<TAB>"value"`` with both sides JSON-quoted, the classic key/value report line."""
    return F.concat(json_quote(key), F.lit("\t"), json_quote(value))


def write_keyed_lines(df: DataFrame, key: str, value: str, path: str, order: list[Column] | None = None) -> None:
    """Write ``"key"<TAB>"value"`` lines."""
    write_lines(df.withColumn("_line", keyed_line(key, value)), "_line", path, order)


def read_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Text files as ``key`` and ``line``, one row per line; the numbers in ``key`` keep equal lines apart."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias(key), F.col("value").alias("line"))
