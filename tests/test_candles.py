"""Candles on a hand-computed case, and their laws on generated trades."""

import math

from hypothesis import Phase, given, settings, strategies as st
from pyspark.sql import functions as F

from tickline.operators.candles import build_candles, rollup_candles
from tickline.plans.intraday import intraday_view
from tickline.plans.silver import build_silver

from helpers import bronze, ms, trade

HAND = [
    trade("t1", "2024-01-01 00:00:01", 1, 100, 1, "Buy"),
    trade("t2", "2024-01-01 00:00:01", 2, 104, 2, "Sell"),
    trade("t3", "2024-01-01 00:00:30", 3, 96, 1, "buy", block=True),
    trade("t4", "2024-01-01 00:00:59.999", 4, 102, 4, "Buy"),
    trade("t4", "2024-01-01 00:00:59.999", 4, 102, 4, "Buy"),
    trade("t5", "2024-01-01 00:01:00", 5, 103, 2, "Sell"),
    trade("t6", "2024-01-01 00:01:10", 6, 0, 1, "Buy"),
]


def _rows(df, order="window_start"):
    return [r.asDict() for r in df.orderBy(order).collect()]


def test_hand_computed_candles(spark):
    silver = build_silver(bronze(spark, HAND))
    assert silver.count() == 5
    c = _rows(build_candles(silver))
    assert len(c) == 2
    first, second = c
    assert (first["open_price"], first["high_price"], first["low_price"], first["close_price"]) == (100, 104, 96, 102)
    assert (first["volume"], first["notional_usd"], first["vwap"], first["trade_count"]) == (8, 812, 101.5, 4)
    assert (first["buy_volume"], first["sell_volume"], first["taker_imbalance"], first["block_trade_count"]) == (6, 2, 0.5, 1)
    assert (second["open_price"], second["close_price"], second["volume"], second["trade_count"]) == (103, 103, 2, 1)
    assert (second["buy_volume"], second["sell_volume"], second["taker_imbalance"]) == (0, 2, -1)


def test_hand_computed_rollup_and_measures(spark):
    candles = build_candles(build_silver(bronze(spark, HAND)))
    r = _rows(rollup_candles(candles, 300))[0]
    assert (r["open_price"], r["high_price"], r["low_price"], r["close_price"]) == (100, 104, 96, 103)
    assert (r["volume"], r["notional_usd"], r["trade_count"], r["buy_volume"], r["sell_volume"]) == (10, 1018, 5, 6, 4)
    assert math.isclose(r["vwap"], 101.8) and math.isclose(r["taker_imbalance"], 0.2)
    m = intraday_view(candles).query(["return_pct", "mid_price", "body_pct", "upper_wick_pct", "lower_wick_pct",
                                      "close_stddev", "candle_type"], ["ts_5m"]).collect()[0]
    assert math.isclose(m["return_pct"], 3.0) and math.isclose(m["mid_price"], 101.5)
    assert math.isclose(m["body_pct"], 37.5) and math.isclose(m["upper_wick_pct"], 12.5)
    assert math.isclose(m["lower_wick_pct"], 50.0) and math.isclose(m["close_stddev"], math.sqrt(0.5))
    assert m["candle_type"] == "Bullish"


def test_flat_candle_has_no_shape(spark):
    rows = [trade("a", "2024-01-01 00:00:01", 1, 50, 1), trade("b", "2024-01-01 00:00:02", 2, 50, 1)]
    candles = build_candles(build_silver(bronze(spark, rows)))
    m = intraday_view(candles).query(["body_pct", "upper_wick_pct", "price_efficiency", "candle_type",
                                      "close_stddev"], ["ts_1h"]).collect()[0]
    assert m["body_pct"] is None and m["upper_wick_pct"] is None and m["price_efficiency"] is None
    assert m["candle_type"] == "Doji" and m["close_stddev"] is None


trades_strategy = st.lists(
    st.tuples(st.integers(0, 7200_000), st.integers(1, 4000).map(lambda p: p / 4),
              st.integers(1, 640).map(lambda q: q / 64), st.sampled_from(["Buy", "Sell"]),
              st.sampled_from(["AAA", "BBB", None])),
    min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, phases=(Phase.explicit, Phase.reuse, Phase.generate))
@given(trades_strategy)
def test_candle_laws_and_rollup(spark, generated):
    base = ms("2024-01-01 00:00:00")
    rows = [(f"id{i}", sym, price, qty, side, base + off, i, i % 7 == 0, base + off + 50)
            for i, (off, price, qty, side, sym) in enumerate(generated)]
    silver = build_silver(bronze(spark, rows))
    c1 = build_candles(silver)
    bad = c1.filter((F.col("low_price") > F.least("open_price", "close_price", "vwap"))
                    | (F.col("high_price") < F.greatest("open_price", "close_price", "vwap"))
                    | (F.abs(F.col("buy_volume") + F.col("sell_volume") - F.col("volume")) > 1e-9)
                    | (F.abs("taker_imbalance") > 1))
    assert bad.count() == 0
    direct = sorted((tuple(r) for r in build_candles(silver, 900).collect()), key=_row_key)
    rolled = sorted((tuple(r) for r in rollup_candles(c1, 900).collect()), key=_row_key)
    assert len(direct) == len(rolled)
    for a, b in zip(direct, rolled):
        for x, y in zip(a, b):
            assert (x == y) or (isinstance(x, float) and math.isclose(x, y, rel_tol=1e-12))


def _row_key(row):
    return tuple((v is not None, v) for v in row)


def test_results_ignore_partitioning(spark):
    base = ms("2024-01-01 00:00:00")
    rows = [(f"id{i}", "S" + str(i % 3), 10 + (i % 17) / 4, 1 + (i % 5) / 64, "Buy" if i % 2 else "Sell",
             base + i * 7_000, i, False, base + i * 7_000 + 40) for i in range(400)]
    df = bronze(spark, rows)
    one = sorted((tuple(r) for r in build_candles(build_silver(df.coalesce(1))).collect()), key=_row_key)
    many = sorted((tuple(r) for r in build_candles(build_silver(df.repartition(7))).collect()), key=_row_key)
    assert one == many
