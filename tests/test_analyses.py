"""Dashboard quirks on hand-made candles: rolling-summary endpoints and bucket look-backs."""

import os
from datetime import datetime, timedelta

from tickline import catalog
from tickline import schemas
from tickline.plans.analyses import kpis_24h, rolling_summary, window_summary

AS_OF = "2024-01-02 00:00:00"
END = datetime(2024, 1, 2)


def _candles(spark, rows):
    """rows: (minutes before AS_OF, open, high, low, close, volume)."""
    out = []
    for ago, o, h, lo, c, v in rows:
        start = END - timedelta(minutes=ago)
        out.append((start, start + timedelta(minutes=1), "S", float(o), float(h), float(lo), float(c),
                    float(c), float(v), float(c * v), 1, float(v), 0.0, 1.0, 0))
    return spark.createDataFrame(out, schemas.CANDLES)


def _windows(spark):
    return spark.createDataFrame([("10min", 10, 1), ("1h", 60, 2)], schemas.TRAILING_WINDOWS)


def test_endpoint_modes_disagree_after_an_early_peak(spark):
    rows = [(55, 100, 121, 100, 120, 1), (30, 110, 111, 104, 105, 1), (8, 104, 104, 95, 96, 1), (2, 96, 96, 89, 90, 1)]
    c = _candles(spark, rows)
    ext = {r["label"]: r for r in rolling_summary(c, _windows(spark), AS_OF).collect()}
    fl = {r["label"]: r for r in rolling_summary(c, _windows(spark), AS_OF, endpoints="first_last").collect()}
    assert (ext["1h"]["open_price"], ext["1h"]["current_price"], ext["1h"]["result"]) == (96.0, 120.0, "Up")
    assert (fl["1h"]["open_price"], fl["1h"]["current_price"], fl["1h"]["result"]) == (100.0, 90.0, "Down")
    assert ext["1h"]["change_pct"] >= fl["1h"]["change_pct"]
    assert fl["10min"]["open_price"] == 104.0 and fl["10min"]["current_price"] == 90.0


def test_window_without_bars_gives_no_row(spark):
    c = _candles(spark, [(45, 100, 101, 99, 100, 1)])
    labels = [r["label"] for r in rolling_summary(c, _windows(spark), AS_OF).collect()]
    assert labels == ["1h"]


def test_partial_first_bucket_is_excluded(spark):
    # as_of at 00:07 puts the 24-hour bound inside the 00:05 bucket of the previous day: the
    # candle at 00:06 is after the bound but its bucket starts before it, so it is left out
    as_of = "2024-01-02 00:07:00"
    c = _candles(spark, [(60 * 24 - 1, 50, 50, 50, 50, 1), (60 * 24 - 6, 60, 60, 60, 60, 1),
                         (60 * 24 - 11, 65, 65, 65, 65, 1), (3, 70, 70, 70, 70, 1)])
    row = kpis_24h(c, as_of).collect()[0]
    assert row["trades_24h"] == 2 and row["last_price"] == 70.0 and row["change_24h_pct"] > 0
    assert window_summary(c, "2024-01-02 00:00:00").collect()[0]["open"] == 70.0
    assert window_summary(c, "2024-01-02 00:30:00").collect() == []


def test_volume_spike_baseline_ignores_empty_buckets(spark):
    from tickline.plans.monitoring import volume_spikes
    start = END - timedelta(hours=6)
    rows = []
    for minutes, quote in [(0, 10.0), (15, 10.0), (60, 50.0), (240, 99.0)]:
        t = start + timedelta(minutes=minutes)
        rows.append((t, t + timedelta(minutes=1), "S", 1.0, 1.0, 1.0, 1.0, 1.0, quote, quote, 1, quote, 0.0, 1.0, 0))
    c = spark.createDataFrame(rows, schemas.CANDLES)
    got = [(r["baseline"], r["prior_buckets"], r["ratio"]) for r in volume_spikes(c).collect()]
    assert got == [(10.0, 2, 5.0)]


def test_alert_thresholds_are_strict(spark):
    from tickline.plans.monitoring import block_trade_alerts, imbalance_alerts
    start = END - timedelta(hours=6)
    rows = []
    # (minutes after start, buy volume, sell volume, block trades)
    for minutes, buy, sell, blocks in [(0, 3.0, 1.0, 0), (15, 3.0, 0.5, 0), (30, 1.0, 3.0, 0), (45, 0.5, 3.0, 4),
                                       (60, 1.0, 1.0, 3)]:
        t = start + timedelta(minutes=minutes)
        v = buy + sell
        rows.append((t, t + timedelta(minutes=1), "S", 1.0, 1.0, 1.0, 1.0, 1.0, v, v, 5, buy, sell,
                     (buy - sell) / v, blocks))
    c = spark.createDataFrame(rows, schemas.CANDLES)
    got = sorted((r["ts_15m"].minute, r["pressure"]) for r in imbalance_alerts(c).collect())
    assert got == [(15, "Buy"), (45, "Sell")]
    hours = [(r["block_trades"], r["trades"]) for r in block_trade_alerts(c).collect()]
    assert hours == [(4, 20)]


def test_timeline_range_with_an_open_side(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    from_30th = catalog.timeline_date_range(spark, tables, start="2025-03-30", end=None)
    until_29th = catalog.timeline_date_range(spark, tables, start=None, end="2025-03-29")
    everything = catalog.timeline_date_range(spark, tables, start="1970-01-01", end=None)
    assert from_30th.filter("ts < timestamp'2025-03-30 00:00:00'").isEmpty()
    assert until_29th.filter("ts >= timestamp'2025-03-30 00:00:00'").isEmpty()
    assert from_30th.count() + until_29th.count() == everything.count()


def test_another_instant_changes_the_answer(spark, data_root):
    from tickline import catalog
    tables = f"{data_root}/sf0.001"
    early, late = (catalog.kpis_24h(spark, tables, as_of=as_of) for as_of in ("2025-03-20 00:00:00", "2025-03-31 00:00:00"))
    day = catalog.candles_1m(spark, tables).where("window_start >= '2025-03-19' and window_start < '2025-03-20'")
    assert early.agg({"trades_24h": "sum"}).first()[0] == day.agg({"trade_count": "sum"}).first()[0] > 0
    assert early.exceptAll(late).count() > 0
