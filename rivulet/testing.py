"""Helpers to compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd

INPUT_TABLES = ["raw_packets", "update_messages", "rich_messages", "alert_messages", "stored_measurements",
                "stored_parameters", "stored_alarms", "initial_attributes", "metric_samples"]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[col] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[col] = s.astype("datetime64[us]")
    return out


def _plain(v):
    """Rows, dicts and arrays as plain tuples, and dates as times, so Spark and DuckDB values compare alike."""
    if type(v) is dt.date:
        return pd.Timestamp(v)
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v.get("key"), (list, tuple)):
            return tuple(sorted(zip(v["key"], v["value"])))
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return tuple(_plain(x) for x in seq)
    return v


def _same(a, b, rel: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT:
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (0, "")
    if isinstance(v, dict):
        return (1, str(sorted(v.items())))
    if isinstance(v, float):
        return (1, f"{v:.6e}")
    return (1, str(v))


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results as unordered multisets of rows (empty list: equal)."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} vs {len(expected)}")
    a = _normalise(actual).astype(object)
    e = _normalise(expected).astype(object)
    a = a.apply(lambda col: col.map(_plain))
    e = e.apply(lambda col: col.map(_plain))
    a = a.map(lambda v: None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v)
    e = e.map(lambda v: None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v)
    rows_a = sorted((tuple(r) for r in a.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    rows_e = sorted((tuple(r) for r in e.itertuples(index=False)), key=lambda r: tuple(_key(v) for v in r))
    shown = 0
    for ra, re_ in zip(rows_a, rows_e):
        if not all(_same(x, y, rel) for x, y in zip(ra, re_)):
            problems.append(f"row differs: {ra} vs {re_}")
            shown += 1
            if shown >= 5:
                break
    return problems
