"""Comparing Spark results with DuckDB answers and with plain Python."""

from __future__ import annotations

import glob
import math
import os
from datetime import datetime, timezone

import duckdb
import pandas as pd


def duckdb_answer(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` on DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, local_naive: bool = False):
    if v is None or v is pd.NaT:
        return None
    if local_naive and isinstance(v, datetime) and v.tzinfo is None:
        # Spark hands out timestamps as naive local times of this process.
        v = v.astimezone(timezone.utc)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df) -> list[tuple]:
    """Rows of a Spark or pandas DataFrame as normalised, sorted tuples."""
    if hasattr(df, "toPandas"):
        cols = df.columns
        data = [tuple(_norm(r[c], local_naive=True) for c in cols) for r in df.collect()]
    else:
        cols = list(df.columns)
        data = [tuple(_norm(x) for x in row) for row in df.itertuples(index=False, name=None)]
    return sorted(data, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, expected, columns: list[str] | None = None):
    """Assert equal column names (when given) and equal multisets of rows."""
    if columns is not None:
        assert list(spark_df.columns) == columns
    got = rows_of(spark_df)
    want = rows_of(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"
