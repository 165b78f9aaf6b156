"""Reports over numbered tick values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators.ordered import last_known
from corvid.sources.tables import scan_table

SOURCES = ("a", "b", "c")


def latest_values(ticks: DataFrame, sources: tuple[str, ...] = SOURCES, partitions: int | None = None) -> DataFrame:
    """One row per tick that any of ``sources`` has, with the latest known value of each: ``seq``, ``value_<source>`` ...

    A gap or a NULL keeps the value before it, however old. Repeated ticks must be equal.
    """
    rows = ticks.where(F.col("source").isin(*sources)).groupBy("seq").agg(
        *[F.max(F.when(F.col("source") == s, F.col("value"))).alias(f"own_{s}") for s in sources])
    return last_known(rows, [], ["seq"], {f"value_{s}": f"own_{s}" for s in sources}, partitions=partitions).select(
        "seq", *[f"value_{s}" for s in sources])


def run_tick_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_values(scan_table(spark, data_dir, "tick_values"))


# --- DuckDB statements of the expected results ---------------------------------------------

TICK_LATEST_VALUES_SQL = """
WITH t AS (SELECT seq, max(value) FILTER (WHERE source = 'a') AS a, max(value) FILTER (WHERE source = 'b') AS b,
                  max(value) FILTER (WHERE source = 'c') AS c FROM tick_values WHERE source IN ('a', 'b', 'c') GROUP BY seq)
SELECT seq, last_value(a IGNORE NULLS) OVER w AS value_a, last_value(b IGNORE NULLS) OVER w AS value_b,
       last_value(c IGNORE NULLS) OVER w AS value_c
FROM t WINDOW w AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
