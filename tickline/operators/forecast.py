"""Per-group linear-trend forecast with a prediction interval, as plain aggregates.

Each group's least-squares line comes from Spark's regression aggregates, which combine
partially before the shuffle, so a group with most of the rows still aggregates in
parallel. The interval is the textbook prediction interval of a simple linear
regression (Hyndman and Athanasopoulos, Forecasting: Principles and Practice, §7.9):
ŷ ± z·s·√(1 + 1/n + (x − x̄)²/Sxx), with s² = max(0, Syy − Sxy²/Sxx) / (n − 2).
"""

from __future__ import annotations

from datetime import datetime, timezone
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timebuckets import MICROS_PER_SECOND, date_literal, parse_duration, to_micros, ts_literal


def z_value(width: float) -> float:
    """Two-sided standard-normal quantile for a central interval of ``width``."""
    return NormalDist().inv_cdf(0.5 + width / 2.0)


def linear_trend_forecast(df: DataFrame, time_col: str, value_col: str, group_cols: list[str],
                          origin: str | Column, until: str | Column, every: str = "1 minute", width: float = 0.95,
                          z: float | None = None, min_points: int = 3) -> DataFrame:
    """Forecast ``value_col`` per group on a grid from one step after each group's last
    observation up to ``until`` inclusive.

    ``x`` is measured in steps of ``every`` from ``origin`` (centring on a recent instant
    keeps the regression sums well conditioned). Groups with fewer than ``min_points``
    points give no rows. ``origin`` and ``until`` may be Columns of the group columns, so that
    each group has its own. Returns ``ds``, the group columns, ``y_forecast``, ``y_lower``
    and ``y_upper``.
    """
    step_us = int(parse_duration(every).total_seconds() * MICROS_PER_SECOND)
    origin_us = F.unix_micros(origin) if isinstance(origin, Column) else F.lit(to_micros(origin))
    end = until if isinstance(until, Column) else ts_literal(until)
    x = (F.unix_micros(time_col) - origin_us) / F.lit(float(step_us))
    y = F.col(value_col).cast("double")
    fit = (df.filter(F.col(value_col).isNotNull())
             .select(*group_cols, F.col(time_col).alias("_t"), x.alias("_x"), y.alias("_y"))
             .groupBy(*group_cols)
             .agg(F.count(F.lit(1)).alias("n"), F.avg("_x").alias("x_bar"), F.avg("_y").alias("y_bar"),
                  F.regr_sxx("_y", "_x").alias("sxx"), F.regr_syy("_y", "_x").alias("syy"),
                  F.regr_sxy("_y", "_x").alias("sxy"), F.max("_t").alias("last_t"))
             .filter((F.col("n") >= F.lit(min_points)) & (F.col("sxx") > 0)))
    slope = F.col("sxy") / F.col("sxx")
    fit = (fit.withColumn("b", slope)
              .withColumn("a", F.col("y_bar") - F.col("b") * F.col("x_bar"))
              .withColumn("s", F.sqrt(F.greatest(F.lit(0.0), F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"))
                                      / (F.col("n") - F.lit(2)).cast("double"))))
    start = F.timestamp_micros(F.unix_micros("last_t") + F.lit(step_us))
    grid = F.sequence(start, end, F.make_dt_interval(secs=F.lit(step_us / MICROS_PER_SECOND)))
    points = (fit.filter(start <= end)
                 .withColumn("ds", F.explode(grid)))
    xd = (F.unix_micros("ds") - origin_us) / F.lit(float(step_us))
    zz = z if z is not None else z_value(width)
    half = F.lit(zz) * F.col("s") * F.sqrt(F.lit(1.0) + F.lit(1.0) / F.col("n").cast("double")
                                            + (xd - F.col("x_bar")) * (xd - F.col("x_bar")) / F.col("sxx"))
    yhat = F.col("a") + F.col("b") * xd
    return points.select("ds", *group_cols, yhat.alias("y_forecast"), (yhat - half).alias("y_lower"),
                         (yhat + half).alias("y_upper"))


def forecast_close(candles: DataFrame, as_of: str, train: str = "14 days", horizon: str = "2 hours",
                   width: float = 0.95, z: float | None = 1.959964) -> DataFrame:
    """Forecast each symbol's 1-minute close from ``train`` of candles up to ``as_of + horizon``."""
    start_us = to_micros(as_of) - int(parse_duration(train).total_seconds() * MICROS_PER_SECOND)
    end_us = to_micros(as_of) + int(parse_duration(horizon).total_seconds() * MICROS_PER_SECOND)
    cond = (F.col("symbol").isNotNull() & (F.col("window_start") >= ts_literal(start_us))
            & (F.col("window_start") < ts_literal(as_of)))
    if "date" in candles.columns:
        first_day = datetime.fromtimestamp(start_us / 1e6, tz=timezone.utc).date()
        cond = cond & (F.col("date") >= date_literal(first_day))
    train_rows = candles.filter(cond)
    until = _iso(end_us)
    return linear_trend_forecast(train_rows, "window_start", "close_price", ["symbol"], as_of, until,
                                 "1 minute", width, z)


def _iso(us: int) -> str:
    return datetime.fromtimestamp(us / 1e6, tz=timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
