"""Dashboard datasets and documented analyses over the intraday view.

Each function takes the 1-minute candle table and an explicit ``as_of`` instant and
returns one DataFrame; every analysis groups by ``symbol`` (a NULL symbol is its own
group) so that prices of different instruments never mix. Look-backs are raw-column
filters on ``window_start`` and on the ``date`` partition column, so they prune the
candle table's folders and row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import change_pct, pct
from ..functions.timebuckets import (MARKET_SESSIONS, market_session, utc_hour, utc_weekday,
                                     weekday_name)
from ..operators.trailing import trailing_window_join
from .intraday import (BUCKETS, block_trades, buy_volume, close, high, intraday_view, low,
                       open_, sell_volume, trades, volume_base, volume_quote)
from .metric_view import filtered
from .lookback import DEFAULT_AS_OF, dates_between, since_bucket, since_days

#: Grains of the multi-grain OHLCV report, in minutes.
OHLCV_GRAINS = [5, 10, 15, 20, 30, 60, 240]


def _recent(candles: DataFrame, days: int, as_of: str) -> Column:
    return since_days(days, as_of, df=candles)


# ---- simple grouped analyses ---------------------------------------------------------

def candlestick(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["open", "high", "low", "close"], ["symbol", "ts_4h"],
                   pre_filter=_recent(candles, days, as_of))


def price_vs_vwap(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["close", "vwap", "vwap_distance_pct"], ["symbol", "ts_1h"],
                   pre_filter=_recent(candles, days, as_of))


def period_returns(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["return_pct"], ["symbol", "ts_4h"], pre_filter=_recent(candles, days, as_of))


def volume_breakdown(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["buy_volume", "sell_volume", "volume_base"], ["symbol", "ts_1h"],
                   pre_filter=_recent(candles, days, as_of))


def quote_volume(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["volume_quote"], ["symbol", "ts_1h"], pre_filter=_recent(candles, days, as_of))


def block_trade_activity(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Hours with block trades; the condition acts on the hour's total (a ``having``)."""
    v = intraday_view(candles)
    return v.query(["block_trades", "volume_quote", "close"], ["symbol", "ts_1h"],
                   pre_filter=_recent(candles, days, as_of), having=F.col("block_trades") > 0)


def trade_size(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["avg_trade_size", "trades"], ["symbol", "ts_1h"],
                   pre_filter=_recent(candles, days, as_of))


def trade_frequency(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    """Trades per minute at the hourly grain (divides by 60, the minutes of the grain)."""
    v = intraday_view(candles, bucket_minutes=60)
    return v.query(["trades_per_minute", "trades"], ["symbol", "ts_1h"],
                   pre_filter=_recent(candles, days, as_of))


def imbalance_series(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 1) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["taker_imbalance"], ["symbol", "ts_15m"], pre_filter=_recent(candles, days, as_of))


def cumulative_delta(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Hourly buy-minus-sell volume and its running sum per symbol."""
    v = intraday_view(candles)
    hourly = v.query([("net_delta", buy_volume() - sell_volume())], ["symbol", "ts_1h"],
                     pre_filter=_recent(candles, days, as_of))
    w = Window.partitionBy("symbol").orderBy("ts_1h").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("cumulative_delta", F.sum("net_delta").over(w))


def session_sentiment(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["taker_imbalance", "volume_quote", "block_trades"], ["symbol", "market_session"],
                   pre_filter=_recent(candles, days, as_of),
                   order_by=[F.col("symbol").asc_nulls_first(), F.col("volume_quote").desc()])


def whale_watch(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["block_trades", "volume_quote", "close", "taker_imbalance"], ["symbol", "ts_1h"],
                   pre_filter=_recent(candles, days, as_of), having=F.col("block_trades") > 0)


def range_series(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["range_pct", "range_abs"], ["symbol", "ts_4h"], pre_filter=_recent(candles, days, as_of))


def price_bands(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 3) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["high", "low", "vwap"], ["symbol", "ts_1h"], pre_filter=_recent(candles, days, as_of))


def volume_vs_volatility(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["volume_quote", "range_pct"], ["symbol", "ts_1h"],
                   pre_filter=_recent(candles, days, as_of))


# ---- aggregates of measures -------------------------------------------------------------

def session_volatility(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Daily-session range, then its mean, max and min per session."""
    v = intraday_view(candles)
    return v.reaggregate(
        ["range_pct", "volume_quote"], ["symbol", "date", "market_session"], ["symbol", "market_session"],
        [F.avg("range_pct").alias("mean_range_pct"), F.max("range_pct").alias("max_range_pct"),
         F.min("range_pct").alias("min_range_pct"), F.sum("volume_quote").alias("total_volume_quote")],
        pre_filter=_recent(candles, days, as_of),
        order_by=[F.col("symbol").asc_nulls_first(), F.col("mean_range_pct").desc()])


def hour_weekday_heatmap(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    v = intraday_view(candles)
    return v.reaggregate(
        ["volume_quote", "range_pct"], ["symbol", "ts_1h"], ["symbol", "hour_of_day", "weekday"],
        [F.sum("volume_quote").alias("total_volume_quote"), F.avg("range_pct").alias("mean_range_pct")],
        pre_filter=_recent(candles, days, as_of),
        carry={"hour_of_day": utc_hour("ts_1h"), "weekday": utc_weekday("ts_1h")})


def session_performance(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    v = intraday_view(candles)
    return v.reaggregate(
        ["return_pct", "volume_quote"], ["symbol", "date", "market_session"], ["symbol", "market_session"],
        [F.avg("return_pct").alias("mean_return_pct"), F.sum("volume_quote").alias("total_volume_quote"),
         F.count(F.lit(1)).alias("periods")],
        pre_filter=_recent(candles, days, as_of))


def intraday_seasonality(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    v = intraday_view(candles)
    return v.reaggregate(
        ["volume_quote", "range_pct", "trades"], ["symbol", "ts_1h"], ["symbol", "hour_of_day"],
        [F.avg("volume_quote").alias("mean_volume_quote"), F.avg("range_pct").alias("mean_range_pct"),
         F.avg("trades").alias("mean_trades")],
        pre_filter=_recent(candles, days, as_of), carry={"hour_of_day": utc_hour("ts_1h")})


def weekday_trend(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    v = intraday_view(candles)
    wd = F.dayofweek("date")
    return v.reaggregate(
        ["return_pct", "volume_quote"], ["symbol", "date"], ["symbol", "weekday", "weekday_name"],
        [F.avg("return_pct").alias("mean_return_pct"), F.sum("volume_quote").alias("total_volume_quote")],
        pre_filter=_recent(candles, days, as_of),
        carry={"weekday": wd.cast("int"), "weekday_name": weekday_name(wd)},
        order_by=["weekday", F.col("symbol").asc_nulls_first()])


# ---- dashboard KPIs ------------------------------------------------------------------------

def kpis_24h(candles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The KPI row: last price, 24-hour return, quote volume, pressures and trades."""
    v = intraday_view(candles)
    return v.query(
        [("last_price", close()), ("change_24h_pct", change_pct(open_(), close())),
         ("volume_24h_quote", volume_quote()), ("buy_pressure_pct", pct(buy_volume(), volume_base())),
         ("sell_pressure_pct", pct(sell_volume(), volume_base())), ("trades_24h", trades())],
        ["symbol"], pre_filter=since_bucket("24 hours", BUCKETS["ts_5m"], as_of, df=candles))


def _last_hours(candles: DataFrame, hours: int, as_of: str, grain: str = "ts_15m") -> Column:
    return since_bucket(f"{hours} hours", BUCKETS[grain], as_of, df=candles)


def kpi_current_price(candles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = intraday_view(candles)
    return v.reaggregate(["close"], ["symbol", "ts_15m"], ["symbol"],
                         [F.max_by("close", "ts_15m").alias("current_price")],
                         pre_filter=_last_hours(candles, 1, as_of))


def kpi_change_24h(candles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = intraday_view(candles)
    first_open = F.min_by("open", "ts_15m")
    last_close = F.max_by("close", "ts_15m")
    return v.reaggregate(["open", "close"], ["symbol", "ts_15m"], ["symbol"],
                         [change_pct(first_open, last_close).alias("change_24h_pct")],
                         pre_filter=_last_hours(candles, 24, as_of))


def kpi_volume_24h(candles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = intraday_view(candles)
    return v.query([("volume_24h_quote", volume_quote())], ["symbol"],
                   pre_filter=_last_hours(candles, 24, as_of))


def kpi_sentiment(candles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["taker_imbalance"], ["symbol"], pre_filter=_last_hours(candles, 1, as_of))


def kpi_trades_24h(candles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = intraday_view(candles)
    return v.query([("trades_24h", trades())], ["symbol"], pre_filter=_last_hours(candles, 24, as_of))


def kpi_volatility_24h(candles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = intraday_view(candles)
    return v.reaggregate(["range_pct"], ["symbol", "ts_15m"], ["symbol"],
                         [F.avg("range_pct").alias("mean_range_pct"), F.count(F.lit(1)).alias("buckets")],
                         pre_filter=_last_hours(candles, 24, as_of))


def kpi_blocks_24h(candles: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = intraday_view(candles)
    return v.query([("blocks_24h", block_trades())], ["symbol"], pre_filter=_last_hours(candles, 24, as_of))


def buy_sell_flow(candles: DataFrame, as_of: str = DEFAULT_AS_OF, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Buy, sell and net flow per 15 minutes: the last 24 hours, or dates [start, end]."""
    v = intraday_view(candles)
    if start is not None and end is not None:
        bound = dates_between(start, end, df=candles)
    else:
        bound = _last_hours(candles, 24, as_of)
    return v.query(["buy_volume", "sell_volume"], ["symbol", "ts_15m"], pre_filter=bound,
                   derived={"net_flow": F.col("buy_volume") - F.col("sell_volume")},
                   order_by=["ts_15m", F.col("symbol").asc_nulls_first()])


def window_summary(candles: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 1) -> DataFrame:
    """The trailing window with the true first open and last close."""
    v = intraday_view(candles)
    return v.query(["open", "close", "return_pct", "volume_base", "candle_type"], ["symbol"],
                   pre_filter=_last_hours(candles, hours, as_of, grain="ts_1h"))


def rolling_summary(candles: DataFrame, windows: DataFrame, as_of: str = DEFAULT_AS_OF,
                    endpoints: str = "extremes") -> DataFrame:
    """Open, current price, change and volume per symbol and trailing window of 5-minute bars.

    ``endpoints='extremes'`` takes the least bar open and the greatest bar close of the
    window (as the dashboard table does, so its change is never below the real one);
    ``'first_last'`` takes the first bar's open and the last bar's close.
    """
    v = intraday_view(candles)
    bars = v.query([("bar_open", open_()), ("bar_close", close()), ("bar_volume", volume_base())],
                   ["symbol", "ts_5m"], pre_filter=since_bucket("1 day", 300, as_of, df=candles))
    pairs = trailing_window_join(bars, windows, "ts_5m", 300, as_of)
    if endpoints == "extremes":
        o, c = F.min("bar_open"), F.max("bar_close")
    elif endpoints == "first_last":
        o, c = F.min_by("bar_open", "ts_5m"), F.max_by("bar_close", "ts_5m")
    else:
        raise ValueError(f"unknown endpoints {endpoints!r}")
    out = pairs.groupBy("symbol", "label", "minutes", "position").agg(
        o.alias("open_price"), c.alias("current_price"), F.sum("bar_volume").alias("volume"))
    result = (F.when(F.col("current_price") > F.col("open_price") * F.lit(1.001), F.lit("Up"))
              .when(F.col("current_price") < F.col("open_price") * F.lit(0.999), F.lit("Down"))
              .otherwise(F.lit("Stable")))
    return (out.withColumn("change_pct", change_pct(F.col("open_price"), F.col("current_price")))
               .withColumn("result", result)
               .select("symbol", "label", "minutes", "position", "open_price", "current_price",
                       "change_pct", "volume", "result")
               .orderBy("position", F.col("symbol").asc_nulls_first()))


# ---- multi-grain and roll-ups -----------------------------------------------------------

def ohlcv_multi_grain(candles: DataFrame, grains: list[int] = OHLCV_GRAINS) -> DataFrame:
    """OHLCV at several grains in one pass: each candle is tagged with every grain and
    a single grouped aggregation (one shuffle) computes all of them."""
    v = intraday_view(candles)
    rows = v.rows().withColumn("grain_minutes", F.explode(F.array(*[F.lit(g) for g in grains])))
    us = F.unix_micros("window_start")
    step = F.col("grain_minutes").cast("long") * F.lit(60_000_000)
    rows = rows.withColumn("bucket_start", F.timestamp_micros(us - F.pmod(us, step)))
    return rows.groupBy("grain_minutes", "symbol", "bucket_start").agg(
        open_().alias("open"), high().alias("high"), low().alias("low"), close().alias("close"),
        volume_base().alias("volume_base"), volume_quote().alias("volume_quote"),
        trades().alias("trades"))


def session_drilldown(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 7) -> DataFrame:
    """Hour, session and total levels per symbol from one ``rollup``."""
    v = intraday_view(candles)
    rows = v.rows(["symbol", "market_session", "ts_1h"], pre_filter=_recent(candles, days, as_of))
    gid = F.grouping_id("symbol", "market_session", "ts_1h")
    out = rows.rollup("symbol", "market_session", "ts_1h").agg(
        gid.alias("_gid"), volume_quote().alias("volume_quote"), trades().alias("trades"),
        F.try_divide(buy_volume() - sell_volume(), volume_base()).alias("taker_imbalance"))
    level = (F.when(F.col("_gid") == 0, F.lit("hour")).when(F.col("_gid") == 1, F.lit("session"))
             .otherwise(F.lit("total")))
    return (out.filter(F.col("_gid").isin(0, 1, 3)).withColumn("level", level)
               .select("symbol", "level", "market_session", "ts_1h", "volume_quote", "trades",
                       "taker_imbalance"))


def session_filtered_volume(candles: DataFrame) -> DataFrame:
    """Daily quote volume, whole and per market session through filtered measures."""
    v = intraday_view(candles)
    session = market_session("window_start")
    n = F.col("notional_usd")
    per_session = [(f"{name.lower()}_volume_quote", filtered(F.sum, n, session == F.lit(name)))
                   for _, _, name in MARKET_SESSIONS]
    return v.query([("volume_quote", volume_quote()), *per_session], ["symbol", "date"])


def close_percentiles(candles: DataFrame) -> DataFrame:
    """Daily 10th, 50th and 90th percentile of the 1-minute close, exact and interpolated."""
    v = intraday_view(candles)
    q = F.percentile("close_price", [0.1, 0.5, 0.9])
    out = v.query([("candles", F.count(F.lit(1))), ("_q", q)], ["symbol", "date"])
    return out.select("symbol", "date", "candles", F.col("_q")[0].alias("p10_close"),
                      F.col("_q")[1].alias("median_close"), F.col("_q")[2].alias("p90_close"))


def intraday_price_measures(candles: DataFrame) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["open", "high", "low", "close", "mid_price", "vwap", "range_abs", "range_pct",
                    "return_pct", "close_stddev", "close_cv_pct"], ["symbol", "ts_1h"])


def intraday_flow_measures(candles: DataFrame) -> DataFrame:
    v = intraday_view(candles, bucket_minutes=60)
    return v.query(["volume_base", "volume_quote", "trades", "buy_volume", "sell_volume",
                    "taker_imbalance", "buy_pressure_pct", "sell_pressure_pct", "block_trades",
                    "block_share_pct", "avg_trade_size", "trades_per_minute", "liquidity_score"],
                   ["symbol", "ts_1h"])


def intraday_shape_measures(candles: DataFrame) -> DataFrame:
    v = intraday_view(candles)
    return v.query(["open", "high", "low", "close", "body_pct", "upper_wick_pct", "lower_wick_pct",
                    "price_efficiency", "candle_type", "vwap_distance_pct"], ["symbol", "ts_4h"])


def hourly_with_instrument(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Hourly close and quote volume joined to each instrument's current reference data.

    The instrument side is one row per listed symbol; adaptive execution broadcasts it
    when its measured size is under the broadcast threshold and shuffles otherwise.
    """
    left = intraday_view(candles).query(["close", "volume_quote"], ["symbol", "ts_1h"])
    right = instruments.select("symbol", "status", "tick_size", "lot_size")
    return left.join(right, "symbol", "inner").select(
        "symbol", "ts_1h", "close", "volume_quote", "status", "tick_size", "lot_size")

