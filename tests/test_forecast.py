"""Linear-trend forecast: exact lines, the closed-form interval, and the forecast view."""

import math
from datetime import datetime, timedelta, timezone

import numpy as np

from tickline.operators.forecast import forecast_close, linear_trend_forecast
from tickline.plans.forecast_view import forecast_change_measures, forecast_view

AS_OF = "2024-01-10 00:00:00"
T0 = datetime(2024, 1, 10, tzinfo=timezone.utc)


def _candles(spark, rows):
    return spark.createDataFrame([(T0 + timedelta(minutes=m), s, float(y)) for s, m, y in rows],
                                 "window_start timestamp, symbol string, close_price double")


def test_exact_line_has_zero_width(spark):
    rows = [("A", -m, 100 + 0.5 * (-m)) for m in range(1, 30)]
    out = forecast_close(_candles(spark, rows), AS_OF, "1 day", "10 minutes").orderBy("ds").collect()
    assert len(out) == 11  # from the minute after the last point (as_of - 1 min) to as_of + 10 min
    for r in out:
        x = (r["ds"].replace(tzinfo=timezone.utc) - T0) / timedelta(minutes=1) if r["ds"].tzinfo else \
            (r["ds"] - T0.replace(tzinfo=None)) / timedelta(minutes=1)
        assert math.isclose(r["y_forecast"], 100 + 0.5 * x, rel_tol=1e-9)
        assert math.isclose(r["y_lower"], r["y_forecast"], abs_tol=1e-6)


def test_interval_matches_closed_form(spark):
    rng = np.random.default_rng(5)
    xs = np.arange(-60, 0)
    ys = 50 + 0.1 * xs + rng.normal(0, 1, len(xs))
    rows = [("B", int(x), float(y)) for x, y in zip(xs, ys)] + [("C", -1, 5.0), ("C", -2, 5.0)]
    out = forecast_close(_candles(spark, rows), AS_OF, "1 day", "5 minutes").orderBy("ds").collect()
    assert {r["symbol"] for r in out} == {"B"}
    n = len(xs)
    b, a = np.polyfit(xs, ys, 1)
    sxx = ((xs - xs.mean()) ** 2).sum()
    resid = ys - (a + b * xs)
    s = math.sqrt((resid ** 2).sum() / (n - 2))
    for r, x in zip(out, range(0, 6)):
        yhat = a + b * x
        half = 1.959964 * s * math.sqrt(1 + 1 / n + (x - xs.mean()) ** 2 / sxx)
        assert math.isclose(r["y_forecast"], yhat, rel_tol=1e-9)
        assert math.isclose(r["y_upper"] - r["y_forecast"], half, rel_tol=1e-7)
        assert r["y_lower"] <= r["y_forecast"] <= r["y_upper"]


def test_generic_forecast_skips_short_groups(spark):
    df = spark.createDataFrame([(T0 - timedelta(minutes=m), "g", 1.0) for m in (1, 2)], "t timestamp, g string, v double")
    assert linear_trend_forecast(df, "t", "v", ["g"], AS_OF, "2024-01-10 01:00:00").count() == 0


def test_risk_asymmetry_on_an_asymmetric_table(spark):
    rows = [(T0, "D0", 10.0, 10.0, 12.0), (T0, "D1", 10.0, 9.0, 12.0), (T0, "N", 10.0, None, 12.0)]
    fc = spark.createDataFrame(rows, "ds timestamp, symbol string, y_forecast double, y_lower double, y_upper double")
    got = {r["symbol"]: r for r in forecast_change_measures(fc).collect()}
    assert got["D0"]["risk_asymmetry"] is None
    assert got["D1"]["risk_asymmetry"] == 2.0 == got["D1"]["upside_pct"] / 10
    assert got["N"]["downside_pct"] is None
    assert forecast_view(fc).query(["points"]).collect()[0][0] == 3
