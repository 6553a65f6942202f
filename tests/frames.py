"""Comparing a Spark result with a DuckDB result regardless of row order."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trips", "zones", "weather_payloads", "prediction_log", "actual_feed", "score_requests", "registry_events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def normalise(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    out = pd.DataFrame()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), "<null>")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(type).eq(bool).all() and len(s.dropna()):
            s = s.map(lambda v: "<null>" if v is None or (isinstance(v, float) and np.isnan(v)) else str(bool(v)))
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype(float).round(digits).map(lambda v: "<null>" if np.isnan(v) else repr(v + 0.0))
        else:
            s = s.map(lambda v: "<null>" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        out[c] = s.values
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(spark_df, duck_df: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a, b = normalise(got, digits), normalise(duck_df, digits)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    diff = (a != b).any(axis=1)
    assert not diff.any(), f"{int(diff.sum())} rows differ, first:\n{a[diff].head(3)}\n{b[diff].head(3)}"
