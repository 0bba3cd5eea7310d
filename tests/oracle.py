"""Comparing Spark results with DuckDB statements over the same raw tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("pollutant_daily", "weather_daily", "county_daily_aqi", "state_grid", "county_grid")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return v
    if hasattr(v, "date") and hasattr(v, "hour"):
        return v.date()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, x) if not isinstance(x, float) else (1, round(x, 6)) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns (by name and order) and the same multiset of rows, floats within tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_key)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if x is None or y is None:
                assert x is None and y is None, (ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert str(x) == str(y), (ra, rb)
