"""Order-insensitive comparison of a Spark result with a DuckDB statement of the expected rows."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalize_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalize_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return normalize_rows(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None):
    got = spark_rows(spark_df)
    want = duck_rows(con, sql)
    if columns is not None:
        assert spark_df.columns == columns, spark_df.columns
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs expected {len(want)}"
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
