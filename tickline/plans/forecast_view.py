"""The forecast metric view: 8 dimensions and 20 measures over a forecast table.

The source is the forecast table restricted to non-null, positive point forecasts.
``y``, ``lo`` and ``hi`` below stand for ``y_forecast``, ``y_lower`` and ``y_upper``.
The horizon bucket counts whole minutes back from the greatest ``ds`` of the whole,
unfiltered table, taken once as an uncorrelated scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arith import change_pct, direction, div, pct
from ..functions.timebuckets import time_bucket, ts_literal, utc_date
from .metric_view import Dimension, Measure, MetricView

#: Horizon buckets: (least whole minutes before the forecast's end, label, display order).
HORIZON_BUCKETS = [(1380, "0-1h", 1), (1200, "1-4h", 2), (720, "4-12h", 3), (None, "12-24h", 4)]


def minutes_before(ts: Column, end: Column) -> Column:
    """Whole minutes elapsed from ``ts`` to ``end``."""
    return F.floor((F.unix_micros(end) - F.unix_micros(ts)) / F.lit(60_000_000)).cast("long")


def horizon_bucket(minutes: Column) -> Column:
    expr = None
    for least, label, _ in HORIZON_BUCKETS:
        if least is None:
            return expr.otherwise(F.lit(label))
        cond = minutes >= F.lit(least)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def horizon_order(bucket: Column) -> Column:
    expr = None
    for _, label, order in HORIZON_BUCKETS:
        cond = bucket == F.lit(label)
        expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
    return expr.cast("int")


def lead_bucket(ts: Column, as_of: str) -> Column:
    """Horizon measured forward from ``as_of``: 0-1h, 1-4h, 4-12h or 12-24h ahead."""
    ahead = minutes_before(ts_literal(as_of), ts)
    return (F.when(ahead < 60, F.lit("0-1h")).when(ahead < 240, F.lit("1-4h"))
            .when(ahead < 720, F.lit("4-12h")).otherwise(F.lit("12-24h")))


def forecast_measures() -> list[Measure]:
    y, lo, hi = F.col("y_forecast"), F.col("y_lower"), F.col("y_upper")
    Y, LO, HI = F.avg(y), F.avg(lo), F.avg(hi)
    Y0, Y1 = F.min_by(y, "ds"), F.max_by(y, "ds")
    W = F.avg(div(hi - lo, y)) * F.lit(100.0)
    span_s = (F.unix_micros(F.max("ds")) - F.unix_micros(F.min("ds"))) / F.lit(1e6)
    return [
        Measure("forecast_price", Y, "Forecast price"),
        Measure("forecast_first", Y0, "First forecast"),
        Measure("forecast_last", Y1, "Last forecast"),
        Measure("forecast_min", F.min(y), "Least forecast"),
        Measure("forecast_max", F.max(y), "Greatest forecast"),
        Measure("lower_bound", LO, "Lower bound (95%)"),
        Measure("upper_bound", HI, "Upper bound (95%)"),
        Measure("interval_width", F.avg(hi - lo), "Interval width"),
        Measure("interval_width_pct", W, "Interval width %", "a mean of ratios"),
        Measure("confidence_score", F.lit(100.0) - W, "Confidence score", "not clamped"),
        Measure("change_pct", change_pct(Y0, Y1), "Forecast change %"),
        Measure("change_abs", Y1 - Y0, "Forecast change"),
        Measure("trend", direction(Y0, Y1), "Trend"),
        Measure("forecast_stddev", F.stddev_samp(y), "Forecast deviation"),
        Measure("upside_pct", pct(HI - Y, Y), "Upside %"),
        Measure("downside_pct", pct(Y - LO, Y), "Downside %"),
        Measure("risk_asymmetry", div(HI - Y, Y - LO), "Risk asymmetry",
                "NULL when the downside is 0"),
        Measure("points", F.count(F.lit(1)), "Points"),
        Measure("span_minutes", span_s / F.lit(60.0), "Span in minutes"),
        Measure("span_hours", span_s / F.lit(3600.0), "Span in hours"),
    ]


def forecast_dimensions(end: Column, as_of: str | None = None) -> list[Dimension]:
    dims = [
        Dimension("symbol", F.col("symbol"), "Symbol"),
        Dimension("ts", F.col("ds"), "Forecast time"),
        Dimension("ts_15m", time_bucket("ds", 900), "15 minutes"),
        Dimension("ts_30m", time_bucket("ds", 1800), "30 minutes"),
        Dimension("ts_1h", time_bucket("ds", 3600), "Hour"),
        Dimension("ts_4h", time_bucket("ds", 14400), "4 hours"),
        Dimension("horizon_bucket", horizon_bucket(minutes_before(F.col("ds"), end)), "Horizon"),
        Dimension("date", utc_date("ds"), "Forecast date"),
    ]
    if as_of is not None:
        dims.append(Dimension("lead_bucket", lead_bucket(F.col("ds"), as_of), "Lead from as_of"))
    return dims


def usable_forecast() -> Column:
    return F.col("y_forecast").isNotNull() & (F.col("y_forecast") > F.lit(0))


def forecast_view(forecast: DataFrame, as_of: str | None = None) -> MetricView:
    """The view over a forecast table (``ds, symbol, y_forecast, y_lower, y_upper``)."""
    end = forecast.select(F.max("ds")).scalar()
    return MetricView.of(forecast, forecast_dimensions(end, as_of), forecast_measures(),
                         filter=usable_forecast(), name="forecast")


# ---- analyses over the view ---------------------------------------------------------------

def forecast_level_measures(forecast: DataFrame) -> DataFrame:
    v = forecast_view(forecast)
    return v.query(["forecast_price", "forecast_first", "forecast_last", "forecast_min", "forecast_max",
                    "lower_bound", "upper_bound", "interval_width", "interval_width_pct",
                    "confidence_score"], ["symbol", "horizon_bucket"])


def forecast_change_measures(forecast: DataFrame) -> DataFrame:
    v = forecast_view(forecast)
    return v.query(["change_pct", "change_abs", "trend", "forecast_stddev", "upside_pct", "downside_pct",
                    "risk_asymmetry", "points", "span_minutes", "span_hours"], ["symbol"])


def forecast_cone(forecast: DataFrame) -> DataFrame:
    v = forecast_view(forecast)
    return v.query(["forecast_price", "lower_bound", "upper_bound"], ["symbol", "ts_1h"])


def forecast_spread(forecast: DataFrame) -> DataFrame:
    v = forecast_view(forecast)
    both = F.col("y_lower").isNotNull() & F.col("y_upper").isNotNull()
    width = F.avg(F.when(both, F.col("y_upper") - F.col("y_lower")))
    return v.query([("interval_width", width), "forecast_price"], ["symbol", "ts_1h"])


def forecast_direction(forecast: DataFrame) -> DataFrame:
    v = forecast_view(forecast)
    c = F.col("change_pct")
    label = F.when(c > 0, F.lit("Up")).when(c < 0, F.lit("Down")).otherwise(F.lit("Sideways"))
    return v.query(["change_pct", "forecast_first", "forecast_last"], ["symbol"],
                   derived={"direction": label})


def uncertainty_by_horizon(forecast: DataFrame) -> DataFrame:
    """Relative width per forecast point, then its mean and maximum per horizon bucket."""
    v = forecast_view(forecast)
    return v.reaggregate(
        [("w", F.avg(div(F.col("y_upper") - F.col("y_lower"), F.col("y_forecast"))) * F.lit(100.0))],
        ["symbol", "ts", "horizon_bucket"], ["symbol", "horizon_bucket"],
        [F.avg("w").alias("mean_width_pct"), F.max("w").alias("max_width_pct")],
    ).withColumn("order_key", horizon_order(F.col("horizon_bucket"))).select(
        "symbol", "horizon_bucket", "order_key", "mean_width_pct", "max_width_pct"
    ).orderBy(F.col("symbol").asc_nulls_first(), "order_key")


def forecast_lead_measures(forecast: DataFrame, origin: str) -> DataFrame:
    """Forecast level and relative uncertainty per symbol and lead time from the run at
    ``origin`` (0-1h, 1-4h, 4-12h, 12-24h ahead); unlike the horizon bucket, it does not
    assume the forecast runs 24 hours."""
    v = forecast_view(forecast, as_of=origin)
    return v.query(["forecast_price", "interval_width_pct", "points"], ["symbol", "lead_bucket"])


def kpi_forecast_1h(forecast: DataFrame) -> DataFrame:
    v = forecast_view(forecast)
    return v.query(["forecast_price", "interval_width_pct"], ["symbol"],
                   where=F.col("horizon_bucket") == F.lit("0-1h"))
