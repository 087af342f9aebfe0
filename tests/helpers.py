"""Comparison helpers: run reference SQL in DuckDB over the Parquet tables
and compare with a Spark result, key by key, with a float tolerance."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd
import pytest

from candlelake.sources.tables import RAW_TABLES


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if not isinstance(v, (list, dict, tuple)) and not hasattr(v, "__len__"):
        try:
            if pd.isna(v):
                return None
        except (TypeError, ValueError):
            pass
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) \
            if pd.Timestamp(a).tzinfo is None and pd.Timestamp(b).tzinfo is None \
            else pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, key: list[str], columns: list[str] | None = None):
    """Spark result equals the expected rows, matched by key."""
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns) == list(columns) or set(columns) <= set(got.columns)
    g = {r[:len(key)]: r for r in rows(got, key + [c for c in columns if c not in key])}
    e = {r[:len(key)]: r for r in rows(expected, key + [c for c in columns if c not in key])}
    assert len(g) == len(got), "duplicate keys in result"
    missing = set(e) - set(g)
    extra = set(g) - set(e)
    assert not missing and not extra, f"missing {sorted(missing)[:5]} extra {sorted(extra)[:5]}"
    for k, row in g.items():
        other = e[k]
        for name, a, b in zip(key + [c for c in columns if c not in key], row, other):
            assert same(a, b), f"{k}: column {name}: {a!r} != {b!r}"


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root
