"""Row-set comparison of Spark and DuckDB results (order ignored, doubles rounded)."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ["spans", "traces", "service_calls", "app_logs", "trace_records", "assessments", "alert_rules"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), 6) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return ts.tz_convert("UTC").isoformat()
    if isinstance(v, date):
        return pd.Timestamp(v).tz_localize("UTC").isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(items[0][0], (list, tuple)):
            pass
        return tuple(_norm(x) for x in items)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=repr)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    rows = []
    for r in sdf.collect():
        rows.append(tuple(_norm(_py(x)) for x in r))
    return cols, sorted(rows, key=repr)


def _py(x):
    if hasattr(x, "asDict"):
        return tuple(_py(v) for v in x)
    if isinstance(x, list):
        return [_py(v) for v in x]
    if isinstance(x, dict):
        return {k: _py(v) for k, v in x.items()}
    return x


def assert_same(sdf, con, sql: str) -> None:
    cols, srows = spark_rows(sdf)
    ddf = con.execute(sql).df()
    drows = rows_of(ddf, cols)
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} duckdb {len(drows)}"
    for a, b in zip(srows, drows):
        assert a == b, f"rows differ:\nspark  {a}\nduckdb {b}"
