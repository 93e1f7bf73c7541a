"""Streaming deduplication that keeps the latest version of each trade, as batch silver does.

:func:`tickline.streaming.dedup.dedup_stream` keeps the first arrival, which is right for
re-sent trades. A revised trade (a later version with another event time or price)
needs the batch rule instead: hold every id until the event-time watermark passes the
greatest event time seen for it, then emit its latest version once. That costs the
watermark delay in latency and one small state row per open id, and runs a Python state
function per id and micro-batch, so it is opt-in.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.trades import TIE_BREAK
from ..schemas import TYPED_COLUMNS, TYPED_TRADES


def _null_low(v):
    """Sort key that puts NULL below every value and NaN above, as Spark does."""
    if v is None:
        return (0, 0)
    return (2, 0) if isinstance(v, float) and math.isnan(v) else (1, v)


def _rank(row: dict) -> tuple:
    """Greater is later: event time, then earliest arrival, then smallest sequence, then
    the tie-break columns with NULL lowest (the order of the batch rule)."""
    return (row["trade_time_ms"], -row["ingested_at_ms"], -row["cross_sequence"],
            *[_null_low(row[c]) for c in TIE_BREAK])


def _clean(v):
    if v is None:
        return None
    try:
        if pd.isna(v) and not (isinstance(v, float) and math.isnan(v)):
            return None
    except (TypeError, ValueError):
        pass
    return v.to_pydatetime() if isinstance(v, pd.Timestamp) else v


def _latest_state_fn(key, batches, state):
    if state.hasTimedOut:
        row = dict(zip(TYPED_COLUMNS, state.get))
        state.remove()
        yield pd.DataFrame([row], columns=TYPED_COLUMNS)
        return
    best = dict(zip(TYPED_COLUMNS, state.get)) if state.exists else None
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            rec = {k: _clean(v) for k, v in rec.items()}
            if best is None or _rank(rec) > _rank(best):
                best = rec
    state.update(tuple(best[c] for c in TYPED_COLUMNS))
    state.setTimeoutTimestamp(max(int(best["trade_time_ms"]), state.getCurrentWatermarkMs() + 1))


def dedup_latest_stream(typed: DataFrame, delay: str = "5 minutes", event_col: str = "trade_ts") -> DataFrame:
    """Typed trades of a stream -> the latest version of each trade id, emitted once the
    watermark (max event time − ``delay``) passes the id's greatest event time."""
    return (typed.withWatermark(event_col, delay)
                 .groupBy("trade_id")
                 .applyInPandasWithState(_latest_state_fn, TYPED_TRADES, TYPED_TRADES, "append",
                                         GroupStateTimeout.EventTimeTimeout))


#: Changed latest versions: the typed columns plus the date of the version they replace.
CHANGES = T.StructType(list(TYPED_TRADES.fields) + [T.StructField("previous_date", T.DateType())])


def _same(a: dict, b: dict) -> bool:
    return all(_null_low(a[c]) == _null_low(b[c]) for c in TYPED_COLUMNS)


def _changes_state_fn(key, batches, state):
    old = dict(zip(TYPED_COLUMNS, state.get)) if state.exists else None
    best = old
    for pdf in batches:
        for rec in pdf.to_dict("records"):
            rec = {k: _clean(v) for k, v in rec.items()}
            if best is None or _rank(rec) > _rank(best):
                best = rec
    if old is not None and _same(best, old):
        return
    state.update(tuple(best[c] for c in TYPED_COLUMNS))
    previous = None
    if old is not None:
        previous = (datetime(1970, 1, 1, tzinfo=timezone.utc)
                    + timedelta(milliseconds=int(old["trade_time_ms"]))).date()
    yield pd.DataFrame([{**best, "previous_date": previous}], columns=CHANGES.fieldNames())


def latest_version_changes(typed: DataFrame) -> DataFrame:
    """Typed trades of a stream -> the latest versions that changed in each micro-batch.

    The current latest version of every trade id lives in keyed streaming state (use the
    RocksDB state store provider for large stores), so a batch costs point lookups for
    its own ids instead of a scan of all stored ids. Each output row is a new or replaced
    latest version with the date of the version it replaces (NULL for a new id); re-sent
    or older versions give no row. State is kept for every id, as the table is.
    """
    return (typed.groupBy("trade_id")
                 .applyInPandasWithState(_changes_state_fn, CHANGES, TYPED_TRADES, "update",
                                         GroupStateTimeout.NoTimeout))
