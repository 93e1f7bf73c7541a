"""The price timeline: recent 1-minute closes followed by the forecast, as one view.

History rows carry NULL bounds and the series tag ``History``; forecast rows carry their
bounds and ``Forecast``. Unless ``series`` is a grouping key, a bucket may mix both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import change_pct, direction, div, pct
from ..functions.timebuckets import time_bucket, utc_date
from .intraday import intraday_view
from .lookback import DEFAULT_AS_OF, dates_between, since_bucket, since_instant
from .metric_view import Dimension, Measure, MetricView

HISTORY, FORECAST = "History", "Forecast"


def price_timeline(candles: DataFrame, forecast: DataFrame, as_of: str = DEFAULT_AS_OF,
                   days: int = 7) -> DataFrame:
    """``UNION ALL`` of the last ``days`` of closes and the non-null forecasts."""
    history = candles.filter(since_instant(f"{days} days", as_of, df=candles)).select(
        F.col("window_start").alias("ts"), "symbol", F.col("close_price").alias("p"),
        F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"),
        F.lit(HISTORY).alias("series"))
    future = forecast.filter(F.col("y_forecast").isNotNull()).select(
        F.col("ds").alias("ts"), "symbol", F.col("y_forecast").alias("p"),
        F.col("y_lower").alias("lo"), F.col("y_upper").alias("hi"), F.lit(FORECAST).alias("series"))
    return history.unionByName(future)


def timeline_measures() -> list[Measure]:
    p, lo, hi = F.col("p"), F.col("lo"), F.col("hi")
    PF, PL = F.min_by(p, "ts"), F.max_by(p, "ts")
    span_h = (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))) / F.lit(3.6e9)
    return [
        Measure("price", F.avg(p), "Price (USD)", "mean of closes or forecasts", "$#,##0.00", ("value", "quote")),
        Measure("price_first", PF, "First price"),
        Measure("price_last", PL, "Last price"),
        Measure("price_min", F.min(p), "Least price"),
        Measure("price_max", F.max(p), "Greatest price"),
        Measure("change_pct", change_pct(PF, PL), "Change %"),
        Measure("change_abs", PL - PF, "Change"),
        Measure("range_pct", pct(F.max(p) - F.min(p), F.min(p)), "Range %"),
        Measure("lower_bound", F.avg(lo), "Lower bound"),
        Measure("upper_bound", F.avg(hi), "Upper bound"),
        Measure("band_width", F.avg(hi - lo), "Band width"),
        Measure("band_width_pct", F.avg(div(hi - lo, p)) * F.lit(100.0), "Band width %"),
        Measure("price_stddev", F.stddev_samp(p), "Price deviation"),
        Measure("price_cv_pct", pct(F.stddev_samp(p), F.avg(p)), "Coefficient of variation %"),
        Measure("direction", direction(PF, PL), "Direction"),
        Measure("momentum_per_hour", div(PL - PF, span_h), "Momentum per hour",
                "NULL for a single point"),
        Measure("points", F.count(F.lit(1)), "Points", "closes and forecasts in the bucket", "#,##0", ("rows", "observations")),
        Measure("span_hours", span_h, "Span in hours"),
        Measure("has_interval", F.avg(hi).isNotNull(), "Has a confidence interval"),
    ]


def timeline_dimensions() -> list[Dimension]:
    return [
        Dimension("symbol", F.col("symbol"), "Symbol", "trading pair, such as BTCUSDT", ("ticker", "coin")),
        Dimension("series", F.col("series"), "Series", "History for closes, Forecast for predictions", ("origin", "actual or forecast")),
        Dimension("ts", F.col("ts"), "Time"),
        Dimension("ts_15m", time_bucket("ts", 900), "15 minutes"),
        Dimension("ts_30m", time_bucket("ts", 1800), "30 minutes"),
        Dimension("ts_1h", time_bucket("ts", 3600), "Hour"),
        Dimension("ts_4h", time_bucket("ts", 14400), "4 hours"),
        Dimension("date", utc_date("ts"), "Date"),
    ]


def timeline_view(candles: DataFrame, forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> MetricView:
    return MetricView.of(price_timeline(candles, forecast, as_of), timeline_dimensions(),
                         timeline_measures(), name="price_timeline")


def timeline_price_measures(candles: DataFrame, forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = timeline_view(candles, forecast, as_of)
    return v.query(["price", "price_first", "price_last", "price_min", "price_max", "change_pct",
                    "change_abs", "range_pct", "price_stddev", "price_cv_pct", "direction", "points",
                    "span_hours", "momentum_per_hour"], ["symbol", "series", "ts_4h"])


def timeline_band_measures(candles: DataFrame, forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = timeline_view(candles, forecast, as_of)
    return v.query(["lower_bound", "upper_bound", "band_width", "band_width_pct", "has_interval"],
                   ["symbol", "series", "date"])


def timeline_hourly(candles: DataFrame, forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    v = timeline_view(candles, forecast, as_of)
    return v.query(["price", "points"], ["symbol", "series", "ts_1h"])


def timeline_15m(candles: DataFrame, forecast: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean and last price per symbol, series and true 15-minute bucket of the timeline."""
    v = timeline_view(candles, forecast, as_of)
    return v.query(["price", "price_last", "points"], ["symbol", "series", "ts_15m"])


def price_history_and_forecast(candles: DataFrame, forecast: DataFrame, as_of: str = DEFAULT_AS_OF,
                               days: int = 7, start: str | None = None,
                               end: str | None = None) -> DataFrame:
    """The dashboard line: 15-minute closes, then every forecast point with its bounds.

    ``start`` and ``end`` (UTC dates, inclusive) replace the look-back and bound the forecast
    as well; with only one of them, the other side is open.
    """
    v = intraday_view(candles)
    bound = (dates_between(start, end, df=candles) if start or end
             else since_bucket(f"{days} days", 900, as_of, df=candles))
    history = v.query(["close"], ["symbol", "ts_15m"], pre_filter=bound).select(
        "symbol", F.col("ts_15m").alias("ts"), F.lit(HISTORY).alias("series"),
        F.col("close").alias("price"), F.lit(None).cast("double").alias("lower"),
        F.lit(None).cast("double").alias("upper"))
    future = forecast.filter(F.col("y_forecast").isNotNull() & (F.col("y_forecast") > 0)
                             & dates_between(start, end, "ds")).select(
        "symbol", F.col("ds").alias("ts"), F.lit(FORECAST).alias("series"),
        F.col("y_forecast").alias("price"), F.col("y_lower").alias("lower"), F.col("y_upper").alias("upper"))
    return history.unionByName(future).orderBy("ts", F.col("symbol").asc_nulls_first(), "series")
