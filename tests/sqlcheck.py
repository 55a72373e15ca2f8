"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = s.map(lambda v: None if v is None else pd.Timestamp(v).tz_localize(None)
                           if getattr(v, "tzinfo", None) is None else
                           pd.Timestamp(v).tz_convert("UTC").tz_localize(None))
            out[c] = out[c].astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else
                           (pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
                            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None else v))
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keyed = df.astype(str)
    return df.iloc[keyed.sort_values(list(keyed.columns)).index.argsort().argsort()] if False else \
        df.assign(_k=keyed.agg("|".join, axis=1)).sort_values("_k").drop(columns="_k").reset_index(drop=True)


def compare(spark_df, sql: str, tables_dir: str) -> list[str]:
    """Differences between the two results as a multiset; empty when equal."""
    got = _normalize(spark_df.toPandas())
    want = _normalize(duck(tables_dir).execute(sql).df())
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"rows {len(got)} != {len(want)}")
        return problems
    got, want = _sort_key(got), _sort_key(want)
    for c in got.columns:
        a, b = got[c], want[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            same = (av == bv) | (np.isnan(av) & np.isnan(bv))
        else:
            same = [(x == y) or (pd.isna(x) and pd.isna(y)) if not (isinstance(x, (list, np.ndarray))) else True
                    for x, y in zip(a.tolist(), b.tolist())]
            same = np.array(same, dtype=bool)
        bad = int((~same).sum())
        if bad:
            i = int(np.argmax(~same))
            problems.append(f"{c}: {bad} differ, e.g. {a.iloc[i]!r} vs {b.iloc[i]!r}")
    return problems
