"""Comparison helpers shared by the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "conflict_events", "distance_events", "region_covariates",
    "mining_sheet", "region_aliases", "border_vertices",
]


def duckdb_with_tables(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = pd.to_datetime(s, utc=True).dt.tz_convert(None).astype("datetime64[us]").astype("int64")
            s = s.astype(str)
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(type).eq(bool).all() and len(s.dropna()):
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(bool(v)))
        elif pd.api.types.is_numeric_dtype(s):
            s = pd.to_numeric(s).astype(float).round(9).map(lambda v: "nan" if pd.isna(v) else repr(v + 0.0))
        else:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        out[c] = s
    return out.fillna("<null>").sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Same multiset of rows, comparing numbers to 9 decimals and nulls as equal."""
    expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, b = _normalise(actual), _normalise(expected)
    mismatch = (a != b).any(axis=1)
    assert not mismatch.any(), f"{int(mismatch.sum())} rows differ:\n{a[mismatch].head()}\n{b[mismatch].head()}"
