"""Comparing a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("readings", "model_scores", "turbines", "sites", "score_history", "scoring_runs")


def run_reference(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s) or (
                s.dtype == object and s.notna().any()
                and s.dropna().map(lambda v: isinstance(v, (dt.date, pd.Timestamp))).all()):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.dropna().map(
                lambda v: isinstance(v, (bool, np.bool_))).all() and s.notna().any():
            out[c] = s.astype(object)
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
    return out


def _sort(df: pd.DataFrame, keys) -> pd.DataFrame:
    keys = list(keys or df.columns)
    tmp = df.copy()
    sort_cols = []
    for k in keys:
        col = f"__s_{k}"
        if pd.api.types.is_numeric_dtype(tmp[k]):
            tmp[col] = tmp[k].fillna(-np.inf)
        else:
            tmp[col] = tmp[k].map(lambda v: "" if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        sort_cols.append(col)
    tmp = tmp.sort_values(sort_cols, kind="mergesort").drop(columns=sort_cols)
    return tmp.reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, ordered=False,
                rtol=1e-9, atol=1e-12):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                           list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = _normalise(actual), _normalise(expected)
    if not ordered:
        a, e = _sort(a, keys), _sort(e, keys)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            xv, yv = x.to_numpy(), y.to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan | (xv == yv)
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {bad[:5]}: " \
                                  f"{xv[bad[:5]]} vs {yv[bad[:5]]}"
        else:
            xs = x.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            ys = y.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or (p is None and q is None)
                                                                   or (pd.isna(p) and pd.isna(q)))]
            assert not diff, f"column {c}: {len(diff)} rows differ, first {diff[:5]}: " \
                             f"{[xs[i] for i in diff[:3]]} vs {[ys[i] for i in diff[:3]]}"
