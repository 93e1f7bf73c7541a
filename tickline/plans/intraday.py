"""The intraday metric view over 1-minute candles: 12 dimensions and 32 measures.

The source is the candle table restricted to candles with positive volume and trade
count. Letters in the comments are the shared base aggregates: O, H, L, C (open, high,
low, close of the group), V (base volume), N (quote volume), T (trades), B and S (buy
and sell volume) and K (block trades).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arith import div, pct
from ..functions.timebuckets import (market_session, time_bucket, utc_date, utc_hour,
                                     utc_weekday)
from .metric_view import Dimension, Measure, MetricView

#: Bucket dimensions of the view: name and width in seconds.
BUCKETS = {"ts_5m": 300, "ts_10m": 600, "ts_15m": 900, "ts_20m": 1200,
           "ts_30m": 1800, "ts_1h": 3600, "ts_4h": 14400}


def open_() -> Column:
    return F.min_by("open_price", "window_start")


def high() -> Column:
    return F.max("high_price")


def low() -> Column:
    return F.min("low_price")


def close() -> Column:
    return F.max_by("close_price", "window_start")


def volume_base() -> Column:
    return F.sum("volume")


def volume_quote() -> Column:
    return F.sum("notional_usd")


def trades() -> Column:
    return F.sum("trade_count")


def buy_volume() -> Column:
    return F.sum("buy_volume")


def sell_volume() -> Column:
    return F.sum("sell_volume")


def block_trades() -> Column:
    return F.sum("block_trade_count")


def vwap() -> Column:
    return div(volume_quote(), volume_base())


def taker_imbalance() -> Column:
    """(B − S) ÷ V, a fraction in [−1, 1]."""
    return div(buy_volume() - sell_volume(), volume_base())


def range_pct() -> Column:
    return pct(high() - low(), low())


def return_pct() -> Column:
    return pct(close() - open_(), open_())


def candle_type() -> Column:
    c, o = close(), open_()
    return F.when(c > o, F.lit("Bullish")).when(c < o, F.lit("Bearish")).otherwise(F.lit("Doji"))


def trades_per_minute(bucket_minutes: int = 15) -> Column:
    """T divided by the minutes of the grain the query groups at."""
    return trades().cast("double") / F.lit(float(bucket_minutes))


def intraday_measures(bucket_minutes: int = 15) -> list[Measure]:
    h, l_, c, o = high(), low(), close(), open_()
    spread = h - l_
    return [
        Measure("open", o, "Open"),
        Measure("high", h, "High"),
        Measure("low", l_, "Low"),
        Measure("close", c, "Close"),
        Measure("mid_price", F.avg((F.col("high_price") + F.col("low_price")) / F.lit(2.0)),
                "Mean mid price", "mean over candles of (high + low) / 2"),
        Measure("vwap", vwap(), "VWAP", "N ÷ V, never a mean of candle vwaps"),
        Measure("volume_base", volume_base(), "Base volume"),
        Measure("volume_quote", volume_quote(), "Quote volume"),
        Measure("trades", trades(), "Trades"),
        Measure("buy_volume", buy_volume(), "Buy volume"),
        Measure("sell_volume", sell_volume(), "Sell volume"),
        Measure("taker_imbalance", taker_imbalance(), "Taker imbalance"),
        Measure("buy_pressure_pct", pct(buy_volume(), volume_base()), "Buy pressure %"),
        Measure("sell_pressure_pct", pct(sell_volume(), volume_base()), "Sell pressure %"),
        Measure("block_trades", block_trades(), "Block trades"),
        Measure("block_share_pct", pct(block_trades(), trades()), "Block share %",
                "share of trades, not of volume"),
        Measure("range_abs", spread, "Range"),
        Measure("range_pct", range_pct(), "Range %"),
        Measure("return_pct", return_pct(), "Return %"),
        Measure("close_stddev", F.stddev_samp("close_price"), "Close deviation"),
        Measure("close_cv_pct", pct(F.stddev_samp("close_price"), F.avg("close_price")),
                "Close coefficient of variation %"),
        Measure("avg_trade_size", div(volume_base(), trades()), "Average trade size"),
        Measure("trades_per_minute", trades_per_minute(bucket_minutes), "Trades per minute"),
        Measure("liquidity_score", volume_base() * trades() / F.lit(1_000_000.0), "Liquidity score"),
        Measure("body_pct", pct(F.abs(c - o), spread), "Body %"),
        Measure("upper_wick_pct", pct(h - F.greatest(c, o), spread), "Upper wick %"),
        Measure("lower_wick_pct", pct(F.least(c, o) - l_, spread), "Lower wick %"),
        Measure("candle_type", candle_type(), "Candle type"),
        Measure("price_efficiency", div(F.abs(c - o), spread), "Price efficiency"),
        Measure("vwap_distance_pct", pct(c - vwap(), vwap()), "Distance from vwap %"),
        Measure("median_close", F.median("close_price"), "Median close"),
        Measure("candles", F.count(F.lit(1)), "Candles"),
    ]


def intraday_dimensions() -> list[Dimension]:
    dims = [Dimension("symbol", F.col("symbol"), "Symbol")]
    dims += [Dimension(name, time_bucket("window_start", secs), name) for name, secs in BUCKETS.items()]
    dims += [
        Dimension("date", utc_date("window_start"), "Date"),
        Dimension("market_session", market_session("window_start"), "Market session",
                  "by UTC hour: 0-7 Asia, 8-15 Europe, 16-23 Americas"),
        Dimension("hour_of_day", utc_hour("window_start"), "Hour of day (UTC)"),
        Dimension("weekday", utc_weekday("window_start"), "Weekday, 1 = Sunday"),
    ]
    return dims


def traded(candles: DataFrame) -> Column:
    return (F.col("volume") > F.lit(0)) & (F.col("trade_count") > F.lit(0))


def intraday_view(candles: DataFrame, bucket_minutes: int = 15) -> MetricView:
    """The view over ``candles``; ``bucket_minutes`` sets the trades-per-minute divisor."""
    return MetricView.of(candles, intraday_dimensions(), intraday_measures(bucket_minutes),
                         filter=traded(candles), name="intraday")
