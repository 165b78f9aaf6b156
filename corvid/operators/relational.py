"""Joins and lookups with explicit size and cardinality rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only after counting it; above ``max_rows`` it is joined by shuffle.

    Use for small catalogues (stop words, unit lists). The count is one cheap job over the
    small side; without the hint Spark and AQE still choose broadcast from measured sizes.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def single_value(df: DataFrame, column: str) -> Column:
    """A scalar subquery: the one value of ``column`` in ``df``.

    No row gives NULL; two or more rows fail the query at run time, the SQL rule for
    ``= (subquery)``. Spark runs it as its own small job and inlines the value.
    """
    return df.select(column).scalar()


def anti_join(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with no match in ``other`` (NOT EXISTS)."""
    return df.join(other, on, "left_anti")


def semi_join(df: DataFrame, other: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with at least one match in ``other`` (EXISTS / IN), never duplicated."""
    return df.join(other, on, "left_semi")
