"""Helpers to compare a Spark result with a DuckDB result row for row."""

from __future__ import annotations

import math
import numbers

import duckdb
import numpy as np
import pandas as pd

TABLES = ("appointment_exports", "treatment_aliases", "visit_records", "predict_requests", "prediction_log",
          "outcome_events", "gauge_samples")


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    """Nulls (None, NaN, NaT, NA) -> None; numbers -> float; times -> naive."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, numbers.Number):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (pd.Timestamp, np.datetime64)):
        t = pd.Timestamp(v)
        return t.tz_convert(None) if t.tzinfo else t
    if hasattr(v, "date") and hasattr(v, "tzinfo"):
        t = pd.Timestamp(v)
        return t.tz_convert(None) if t.tzinfo else t
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(x) for x in rec) for rec in df[list(cols)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, round(x, 6) if isinstance(x, float) else str(x))
                                           for x in r))


def assert_same(spark_df: pd.DataFrame, duck_df: pd.DataFrame, cols) -> None:
    a, b = rows(spark_df, cols), rows(duck_df, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert abs(u - v) <= 1e-6 * max(1.0, abs(u), abs(v)), f"row {i} col {c}: {u} != {v}\n{x}\n{y}"
            else:
                assert u == v, f"row {i} col {c}: {u!r} != {v!r}\nspark {x}\nduck  {y}"


def _psi(expected, actual):
    e, a = (np.where(x == 0, 1e-6, x) for x in (expected, actual))
    return float(np.sum((a - e) * np.log(a / e)))


def drift_between(reference, live):
    """``(psi, method, reference values, live values)`` of one feature, computed plainly."""
    r, lv = (side.dropna().astype(float).to_numpy() for side in (reference, live))
    counts = len(r), len(lv)
    if 0 in counts:
        return 0.0, "empty", *counts
    values = np.union1d(r, lv)
    if len(values) <= 10:
        return _psi(*(np.array([np.mean(side == v) for v in values]) for side in (r, lv))), "discrete", *counts
    edges = np.unique(np.percentile(r, np.arange(0, 101, 10)))
    if len(edges) < 3:
        return 0.0, "quantile", *counts

    def shares(x):
        x = x[(x >= edges[0]) & (x <= edges[-1])]
        bins = np.clip(np.searchsorted(edges, x, side="right") - 1, 0, len(edges) - 2)
        return np.bincount(bins, minlength=len(edges) - 1) / max(len(x), 1)

    return _psi(shares(r), shares(lv)), "quantile", *counts
