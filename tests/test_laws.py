"""Laws the analyses promise, checked on a landed data set."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tickline import catalog


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_every_grain_sums_to_the_same_totals(spark, tables):
    sums = (catalog.ohlcv_multi_grain(spark, tables).groupBy("grain_minutes", "symbol")
            .agg(F.sum("trades").alias("t"), F.sum("volume_quote").alias("q")).collect())
    by_symbol = {}
    for r in sums:
        by_symbol.setdefault(r["symbol"], []).append((r["t"], r["q"]))
    for values in by_symbol.values():
        assert len(values) == 7
        assert len({t for t, _ in values}) == 1
        qs = [q for _, q in values]
        assert max(qs) - min(qs) <= 1e-9 * max(abs(q) for q in qs)


def test_session_volumes_add_up(spark, tables):
    for r in catalog.session_filtered_volume(spark, tables).collect():
        parts = sum(v or 0.0 for v in (r["asia_volume_quote"], r["europe_volume_quote"], r["americas_volume_quote"]))
        assert math.isclose(parts, r["volume_quote"], rel_tol=1e-9)
    drill = catalog.session_drilldown(spark, tables)
    totals = {r["symbol"]: r["volume_quote"] for r in drill.filter("level = 'total'").collect()}
    sessions = drill.filter("level = 'session'").groupBy("symbol").agg(F.sum("volume_quote").alias("v")).collect()
    for r in sessions:
        assert math.isclose(r["v"], totals[r["symbol"]], rel_tol=1e-9)


def test_pressures_and_bounds(spark, tables):
    flow = catalog.intraday_flow_measures(spark, tables)
    bad = flow.filter((F.abs(F.col("buy_pressure_pct") + F.col("sell_pressure_pct") - 100) > 1e-9)
                      | (F.abs("taker_imbalance") > 1 + 1e-12))
    assert bad.count() == 0
    prices = catalog.intraday_price_measures(spark, tables)
    assert prices.filter((F.col("low") > F.least("open", "close", "vwap", "mid_price") + 1e-9)
                         | (F.col("high") < F.greatest("open", "close", "vwap", "mid_price") - 1e-9)).count() == 0
    pct = catalog.close_percentiles(spark, tables)
    assert pct.filter((F.col("p10_close") > F.col("median_close")) | (F.col("median_close") > F.col("p90_close"))).count() == 0


def test_cumulative_delta_ends_at_the_total(spark, tables):
    cd = catalog.cumulative_delta(spark, tables)
    last = cd.groupBy("symbol").agg(F.max_by("cumulative_delta", "ts_1h").alias("last"), F.sum("net_delta").alias("total"))
    assert last.filter(F.abs(F.col("last") - F.col("total")) > 1e-6 * F.abs(F.col("total")) + 1e-9).count() == 0


def test_rolling_summary_change_is_never_below_the_true_change(spark, tables):
    ext = catalog.rolling_summary(spark, tables).select("symbol", "label", F.col("change_pct").alias("ext"))
    fl = catalog.rolling_summary_first_last(spark, tables).select("symbol", "label", F.col("change_pct").alias("fl"))
    joined = ext.join(fl, ["symbol", "label"])
    assert joined.count() > 0 and joined.filter(F.col("ext") < F.col("fl") - 1e-9).count() == 0


def test_forecast_bounds_hold(spark, tables):
    fc = catalog.forecast_refresh(spark, tables)
    assert fc.filter((F.col("y_lower") > F.col("y_forecast")) | (F.col("y_forecast") > F.col("y_upper"))).count() == 0
