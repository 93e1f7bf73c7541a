"""The trailing-window equi-join equals the range condition it replaces."""

from datetime import datetime, timedelta, timezone

import pytest

from tickline.functions.timebuckets import ts_literal
from tickline.operators.trailing import trailing_window_join


@pytest.mark.parametrize("as_of", ["2024-01-02 00:00:00", "2024-01-02 00:03:20", "2024-01-01 23:58:59"])
def test_equals_brute_force(spark, as_of):
    start = datetime(2024, 1, 1, 20, 0, tzinfo=timezone.utc)
    bars = [(s, start + timedelta(minutes=5 * i)) for s in ("A", "B") for i in range(0, 60, 1 if s == "A" else 3)]
    windows = [("2m", 2, 1), ("10min", 10, 2), ("1h", 60, 3), ("4h", 240, 4), ("zero", 0, 5)]
    bdf = spark.createDataFrame(bars, "symbol string, ts_5m timestamp")
    wdf = spark.createDataFrame(windows, "label string, minutes int, position int")
    got = sorted((r["symbol"], r["ts_5m"], r["label"]) for r in
                 trailing_window_join(bdf, wdf, "ts_5m", 300, as_of).collect())
    cut = datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)
    want = sorted((s, t.replace(tzinfo=None), label) for s, t in bars for label, m, _ in windows
                  if t >= cut - timedelta(minutes=m))
    got = [(s, t.replace(tzinfo=None) if t.tzinfo else t, lab) for s, t, lab in got]
    assert got == want
    assert ts_literal(as_of) is not None
