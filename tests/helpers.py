"""Comparison helpers: order-insensitive equality of two result tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["ratings", "movies", "rating_uploads", "digits", "item_vector_lines", "trials",
          "run_logs", "tensor_values", "predictions", "requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _plain(v, digits: int):
    """Nested arrays as lists with floats rounded, for text comparison."""
    if v is np.ma.masked:
        return None
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if v is None or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x, digits) for x in v]
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return None if np.isnan(v) else round(float(v), digits) + 0.0
    return v


def normalise(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        kind = str(df[c].dtype)
        if kind in ("bool", "boolean"):
            df[c] = df[c].astype(object).map(lambda v: None if v is None or v is pd.NA else bool(v))
        elif df[c].dtype.kind in "fiu" or kind in ("Int64", "Int32", "Int16", "Int8", "Float64"):
            df[c] = pd.to_numeric(df[c], errors="coerce").astype("float64").round(digits)
        else:
            df[c] = df[c].map(lambda v: repr(_plain(v, digits)) if isinstance(v, (list, np.ndarray)) else v)
    df = df.astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6) -> None:
    expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalise(actual, digits), normalise(expected, digits)
    for c in a.columns:
        bad = a[c].values != e[c].values
        assert not bad.any(), f"column {c}: {a[bad].head(3).to_dict('records')} vs {e[bad].head(3).to_dict('records')}"
