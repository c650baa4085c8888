"""Multiset comparison of query results with a relative float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def register_raw_tables(con: duckdb.DuckDBPyConnection, folder: str, names) -> None:
    for n in names:
        con.execute(f"CREATE OR REPLACE VIEW {n} AS SELECT * FROM read_parquet('{folder}/{n}.parquet')")


def _canon(v):
    if v is None:
        return ("0",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("0",)
        return ("1", f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return ("1", pd.Timestamp(v).isoformat())
    if isinstance(v, dt.date):
        return ("1", v.isoformat())
    return ("1", str(v))


def _rows(df: pd.DataFrame):
    out = []
    for rec in df.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT or (not isinstance(v, (str, bytes)) and v is not None and pd.api.types.is_scalar(v) and pd.isna(v)):
                v = None
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                v = v.item()
            if isinstance(v, int) and not isinstance(v, bool):
                v = int(v)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple(_canon(v) for v in r))


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        return fa == fb or abs(fa - fb) <= rel * max(abs(fa), abs(fb), 1e-9)
    if isinstance(a, (dt.datetime, pd.Timestamp)) or isinstance(b, (dt.datetime, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def differences(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, limit: int = 5):
    """Return a list of human-readable differences (empty when equal as multisets)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")
    a, e = _rows(actual), _rows(expected)
    for ra, re_ in zip(a, e):
        if len(problems) >= limit:
            break
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            problems.append(f"row differs:\n  actual   {ra}\n  expected {re_}")
    return problems
