"""Table scans and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table; filters and projections applied later are pushed into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def define_view(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Register ``df`` as a replaceable temp view, optionally renaming its leading columns.

    A shorter ``columns`` list renames only the first ``len(columns)`` columns, as a SQL
    view column list does.
    """
    if columns:
        names = list(columns) + df.columns[len(columns):]
        df = df.toDF(*names)
    df.createOrReplaceTempView(name)
    return df
