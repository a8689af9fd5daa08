"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

VIEWS = ("departures", "dashboard_requests", "line_options", "corridor_stops", "scheduled_headways")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}.parquet')")
    return con


def sql_frame(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_pydatetime()
    if v is pd.NaT:
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except Exception:
            return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((0, 0.0, "") if v is None else
                 (1, round(float(v), 3), "") if isinstance(v, (int, float)) and not isinstance(v, bool)
                 else (2, 0.0, str(v)) for v in row)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9,
              abs_tol: float = 1e-6) -> tuple[bool, str]:
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=_key)
    w = sorted(want, key=_key)
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False, f"width differs: {a} vs {b}"
        for x, y in zip(a, b):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return False, f"null mismatch: {a} vs {b}"
                continue
            if isinstance(x, float) or isinstance(y, float):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"value mismatch: {a} vs {b}"
            elif x != y:
                return False, f"value mismatch: {a} vs {b}"
    return True, ""


def assert_matches_sql(spark_df, folder: str, sql: str, **tol) -> None:
    got = rows_of(spark_df.toPandas())
    want_df = sql_frame(folder, sql)
    assert list(spark_df.columns) == list(want_df.columns), (spark_df.columns, list(want_df.columns))
    want = rows_of(want_df)
    ok, msg = same_rows(got, want, **tol)
    assert ok, msg
