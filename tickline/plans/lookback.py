"""Look-back filters against an explicit ``as_of`` instant.

Filters are written on the raw time column (and on the ``date`` partition column when
the source has it), never on a derived bucket, so they reach the Parquet scan: a bucket
of width g is at or after x exactly when the raw time is at or after x rounded up to g.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timebuckets import (ceil_to_grain, date_literal, parse_duration, to_micros,
                                     to_utc_datetime, ts_literal, utc_date)

#: The replay clock of the landed March 2025 trade set; pass ``as_of`` for live use.
DEFAULT_AS_OF = "2025-03-31 00:00:00"


def _date_col(df: DataFrame | None, ts_col: str) -> Column:
    if df is not None and "date" in df.columns:
        return F.col("date")
    return utc_date(ts_col)


def since_days(days: int, as_of: str = DEFAULT_AS_OF, ts_col: str = "window_start",
               df: DataFrame | None = None) -> Column:
    """Rows whose UTC date is on or after ``date(as_of) − days`` (no upper bound)."""
    first = to_utc_datetime(as_of).date() - timedelta(days=days)
    return _date_col(df, ts_col) >= date_literal(first)


def dates_between(start: str | None, end: str | None, ts_col: str = "window_start",
                  df: DataFrame | None = None) -> Column:
    """Rows whose UTC date lies in [start, end], both inclusive; a side that is None is open."""
    d = _date_col(df, ts_col)
    after = d >= date_literal(start) if start else F.lit(True)
    return after & (d <= date_literal(end)) if end else after


def since_bucket(duration, grain_seconds: int, as_of: str = DEFAULT_AS_OF,
                 ts_col: str = "window_start", df: DataFrame | None = None) -> Column:
    """Rows whose ``grain_seconds`` bucket starts at or after ``as_of − duration``.

    Expressed as ``ts >= ceil(as_of − duration)`` on the raw column, plus the matching
    date bound, so both the partition filter and the row-group filter apply.
    """
    bound = to_micros(as_of) - int(parse_duration(duration) / timedelta(microseconds=1))
    return _at_or_after(ceil_to_grain(bound, grain_seconds), ts_col, df)


def since_instant(duration, as_of: str = DEFAULT_AS_OF, ts_col: str = "window_start",
                  df: DataFrame | None = None) -> Column:
    """Rows at or after ``as_of − duration``, with no upper bound."""
    bound = to_micros(as_of) - int(parse_duration(duration) / timedelta(microseconds=1))
    return _at_or_after(bound, ts_col, df)


def until_instant(as_of: str, ts_col: str = "window_start", df: DataFrame | None = None) -> Column:
    """Rows before ``as_of``."""
    cond = F.col(ts_col) < ts_literal(as_of)
    if df is not None and "date" in df.columns:
        cond = (F.col("date") <= date_literal(to_utc_datetime(as_of).date())) & cond
    return cond


def _at_or_after(first_us: int, ts_col: str, df: DataFrame | None) -> Column:
    cond = F.col(ts_col) >= ts_literal(first_us)
    if df is not None and "date" in df.columns:
        first_day = datetime.fromtimestamp(first_us / 1e6, tz=timezone.utc).date()
        cond = (F.col("date") >= date_literal(first_day)) & cond
    return cond
