"""Compare a Spark result with the DuckDB reference SQL over the same landed tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

LANDED = ["bronze_trades", "feed_frames", "alt_feed_trades", "price_forecasts",
          "instrument_changes", "trailing_windows"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_col(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]").astype("int64").astype("object").where(s.notna(), None)
    if s.dtype == object:
        vals = [v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))]
        if vals and hasattr(vals[0], "isoformat") and not isinstance(vals[0], str):
            return pd.to_datetime(s).astype("datetime64[us]").astype("int64").astype("object").where(s.notna(), None)
    if pd.api.types.is_bool_dtype(s):
        return s.astype(object)
    return s


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame({c: _norm_col(df[c]) for c in df.columns})
    return out


def _sort_key(df: pd.DataFrame) -> pd.DataFrame:
    keys = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_float_dtype(s):
            keys[c] = s.map(lambda v: "~" if v is None or (isinstance(v, float) and math.isnan(v)) else f"{v:.6g}")
        else:
            keys[c] = s.map(lambda v: "~" if v is None or (isinstance(v, float) and math.isnan(v)) else repr(v))
    return pd.DataFrame(keys)


def sorted_rows(df: pd.DataFrame) -> pd.DataFrame:
    k = _sort_key(df)
    order = k.sort_values(list(k.columns)).index
    return df.loc[order].reset_index(drop=True)


def _close(a, b, rel: float, abs_: float) -> bool:
    a_null, b_null = pd.isna(a), pd.isna(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two results, ignoring row order; empty when they agree."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return [f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row count {len(spark_pdf)} vs {len(duck_pdf)}")
        return problems
    a = sorted_rows(normalize(spark_pdf))
    b = sorted_rows(normalize(duck_pdf))
    for c in a.columns:
        bad = [i for i, (x, y) in enumerate(zip(a[c], b[c])) if not _close(x, y, rel, abs_)]
        if bad:
            i = bad[0]
            problems.append(f"{c}: {len(bad)} rows differ, first {a[c][i]!r} vs {b[c][i]!r}")
    return problems
