"""Freshness, ingest-lag, forecast back-test and market alerts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import div
from ..functions.timebuckets import (MICROS_PER_SECOND, parse_duration, time_bucket, to_utc_datetime, ts_literal,
                                     utc_date)
from ..operators.forecast import linear_trend_forecast
from ..operators.percentiles import exact_percentiles
from .intraday import intraday_view
from .lookback import DEFAULT_AS_OF, dates_between
from .silver import realtime_trades


def last_trades(silver: DataFrame, as_of: str = DEFAULT_AS_OF, candles: DataFrame | None = None) -> DataFrame:
    """Each non-NULL symbol's last trade at or before ``as_of`` (by time, sequence, id).

    Given the candle table, only the silver rows of two windows per symbol are read: the
    last window that ended by ``as_of`` and the window holding ``as_of``. The candles
    locate them, and silver is read from their dates alone (partition pruning) and joined
    to them, instead of scanning every trade.
    """
    cutoff = ts_literal(as_of)
    order = F.struct("trade_time_ms", "cross_sequence", "trade_id")
    rows = silver.filter(F.col("symbol").isNotNull() & (F.col("trade_ts") <= cutoff))
    if candles is not None and "date" in silver.columns:
        c = candles.filter(F.col("symbol").isNotNull() & (F.col("window_start") <= cutoff))
        closed = c.filter(F.col("window_end") <= cutoff).groupBy("symbol").agg(
            F.max("window_start").alias("window_start"))
        holding = c.filter(F.col("window_end") > cutoff).select("symbol", "window_start")
        windows = closed.unionByName(holding).withColumn("date", utc_date("window_start"))
        dates = sorted(r["date"] for r in windows.select("date").distinct().collect())
        if not dates:
            return rows.filter(F.lit(False)).groupBy("symbol").agg(
                F.max_by(F.struct("trade_ts", "price"), order).alias("_t"))
        minute = F.timestamp_millis(F.col("trade_time_ms") - F.pmod(F.col("trade_time_ms"), F.lit(60_000)))
        rows = (rows.filter(F.col("date").isin(*[F.lit(d) for d in dates])).withColumn("window_start", minute)
                    .join(windows, ["symbol", "date", "window_start"], "left_semi"))
    return rows.groupBy("symbol").agg(F.max_by(F.struct("trade_ts", "price"), order).alias("_t"))


def stale_symbols(silver: DataFrame, as_of: str = DEFAULT_AS_OF, max_age: str = "5 minutes",
                  candles: DataFrame | None = None) -> DataFrame:
    """Symbols whose last trade at or before ``as_of`` is older than ``max_age``."""
    cutoff = ts_literal(as_of)
    last = last_trades(silver, as_of, candles)
    age_us = F.unix_micros(cutoff) - F.unix_micros(F.col("_t.trade_ts"))
    limit_us = int(parse_duration(max_age).total_seconds() * MICROS_PER_SECOND)
    return (last.filter(age_us > F.lit(limit_us))
                .select("symbol", F.col("_t.trade_ts").alias("last_trade_ts"),
                        F.col("_t.price").alias("last_price"),
                        (age_us / F.lit(float(MICROS_PER_SECOND))).alias("age_seconds")))


def lag_alerts(silver: DataFrame, every_seconds: int = 3600, p: float = 0.95,
               max_ms: float = 5000.0) -> DataFrame:
    """Symbol windows of arrival time whose exact ``p`` ingest-lag percentile is above ``max_ms``."""
    rt = realtime_trades(silver).withColumn("window_start", time_bucket("ingested_ts", every_seconds))
    keys = ["symbol", "window_start"]
    pct = exact_percentiles(rt, keys, "lag_ms", {"p95_lag_ms": p})
    return (pct.filter(F.col("p95_lag_ms") > F.lit(max_ms))
               .select(*keys, F.col("n").alias("trades"), "p95_lag_ms", F.col("max").alias("max_lag_ms")))


def lag_percentiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate daily lag percentiles per symbol (rank error at most n / accuracy)."""
    rt = realtime_trades(silver).withColumn("date", utc_date("ingested_ts"))
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    out = rt.groupBy("symbol", "date").agg(F.count(F.lit(1)).alias("trades"), q.alias("_q"))
    return out.select("symbol", "date", "trades", F.col("_q")[0].alias("p50_lag_ms"),
                      F.col("_q")[1].alias("p95_lag_ms"), F.col("_q")[2].alias("p99_lag_ms"))


def forecast_pairs(forecast: DataFrame, candles: DataFrame) -> DataFrame:
    """Usable forecasts matched to the realised 1-minute candle of the same minute.

    The join also equates the candle table's ``date`` partition with the forecast's
    date, so dynamic partition pruning reads only the dates the forecasts cover.
    """
    f = (forecast.filter(F.col("y_forecast").isNotNull() & (F.col("y_forecast") > 0))
         .withColumn("_date", utc_date("ds")))
    c = candles.select("symbol", "window_start", "close_price",
                       (F.col("date") if "date" in candles.columns else utc_date("window_start")).alias("_cdate"))
    cond = [f["symbol"] == c["symbol"], f["_date"] == c["_cdate"], f["ds"] == c["window_start"]]
    return f.join(c, cond, "inner").select(f["symbol"], "ds", "close_price", "y_forecast", "y_lower", "y_upper")


def forecast_accuracy(forecast: DataFrame, candles: DataFrame) -> DataFrame:
    e = F.col("close_price") - F.col("y_forecast")
    both = F.col("y_lower").isNotNull() & F.col("y_upper").isNotNull()
    inside = both & (F.col("y_lower") <= F.col("close_price")) & (F.col("close_price") <= F.col("y_upper"))
    covered = F.count_if(both)
    return forecast_pairs(forecast, candles).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("points"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(div(F.abs(e), F.col("close_price"))) * F.lit(100.0)).alias("mape_pct"),
        covered.alias("covered_points"),
        (div(F.count_if(inside).cast("double"), covered.cast("double")) * F.lit(100.0)).alias("coverage_pct"))


def forecast_backtest(candles: DataFrame, first: str, last: str, train_days: int = 14,
                      hours_ahead: int = 2, z: float = 1.959964) -> DataFrame:
    """Errors and interval coverage of the forecasts that would have been made at 00:00 UTC of
    each day from ``first`` to ``last``, per symbol.

    All runs are fitted in one aggregation: a candle counts for each run whose training days
    hold it. No run is fitted on candles at or after its ``as_of``. A close within a relative
    1e-9 of a bound counts as inside.
    """
    day = timedelta(days=1)
    from_day, to_day = to_utc_datetime(first).date() - train_days * day, to_utc_datetime(last).date()
    midnight = time_bucket("window_start", 86400)
    runs = F.sequence(F.greatest(midnight + F.lit(day), ts_literal(first)),
                      F.least(midnight + F.lit(train_days * day), ts_literal(last)), F.lit(day))
    train = (candles.filter(F.col("symbol").isNotNull()
                            & dates_between(from_day.isoformat(), (to_day - day).isoformat(), df=candles))
             .select("symbol", "window_start", "close_price", F.explode(runs).alias("as_of")))
    forecast = linear_trend_forecast(train, "window_start", "close_price", ["as_of", "symbol"], F.col("as_of"),
                                     F.col("as_of") + F.lit(timedelta(hours=hours_ahead)), z=z)
    until_day = to_day + timedelta(hours=hours_ahead)  # a date takes whole days only
    realised = candles.filter(dates_between(from_day.isoformat(), until_day.isoformat(), df=candles)).select(
        "symbol", F.col("window_start").alias("ds"), "close_price")
    close, e = F.col("close_price"), F.col("close_price") - F.col("y_forecast")
    inside = ((close >= F.col("y_lower") - F.abs("y_lower") * F.lit(1e-9))
              & (close <= F.col("y_upper") + F.abs("y_upper") * F.lit(1e-9)))
    return forecast.join(realised, ["symbol", "ds"]).groupBy("as_of", "symbol").agg(
        F.count(F.lit(1)).alias("points"), F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"),
        (F.avg(div(F.abs(e), close)) * F.lit(100.0)).alias("mape_pct"),
        (F.avg(inside.cast("double")) * F.lit(100.0)).alias("coverage_pct"))


def interval_breaches(forecast: DataFrame, candles: DataFrame) -> DataFrame:
    pairs = forecast_pairs(forecast, candles).filter(F.col("y_lower").isNotNull() & F.col("y_upper").isNotNull())
    breach = (F.when(F.col("close_price") < F.col("y_lower"), F.lit("Below"))
              .when(F.col("close_price") > F.col("y_upper"), F.lit("Above")))
    return pairs.withColumn("breach", breach).filter(F.col("breach").isNotNull())


def volume_spikes(candles: DataFrame, factor: float = 2.0, lookback: str = "2 hours",
                  grain: str = "ts_15m") -> DataFrame:
    """Buckets whose quote volume exceeds ``factor`` × the mean of the preceding buckets.

    Only buckets that exist (have candles) count as preceding ones.
    """
    v = intraday_view(candles)
    buckets = v.query(["volume_quote"], ["symbol", grain])
    secs = int(parse_duration(lookback).total_seconds())
    t = F.unix_seconds(F.col(grain))
    w = Window.partitionBy("symbol").orderBy(t).rangeBetween(-secs, -1)
    out = (buckets.withColumn("baseline", F.avg("volume_quote").over(w))
                  .withColumn("prior_buckets", F.count(F.lit(1)).over(w)))
    return (out.filter((F.col("prior_buckets") >= 1) & (F.col("volume_quote") > F.lit(factor) * F.col("baseline")))
               .withColumn("ratio", div(F.col("volume_quote"), F.col("baseline")))
               .select("symbol", grain, "volume_quote", "baseline", "prior_buckets", "ratio"))


def imbalance_alerts(candles: DataFrame, limit: float = 0.5, grain: str = "ts_15m") -> DataFrame:
    v = intraday_view(candles)
    imb = F.col("taker_imbalance")
    pressure = F.when(imb > F.lit(limit), F.lit("Buy")).when(imb < F.lit(-limit), F.lit("Sell"))
    return v.query(["taker_imbalance", "volume_base"], ["symbol", grain],
                   having=(imb > F.lit(limit)) | (imb < F.lit(-limit)), derived={"pressure": pressure})


def block_trade_alerts(candles: DataFrame, limit: int = 3, grain: str = "ts_1h") -> DataFrame:
    v = intraday_view(candles)
    return v.query(["block_trades", "trades", "volume_quote"], ["symbol", grain],
                   having=F.col("block_trades") > F.lit(limit))

