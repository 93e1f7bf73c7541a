"""One table of alerts from all monitoring rules, in which each alert is raised once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timebuckets import ts_literal
from ..sources.storage import path_exists
from . import monitoring as M
from .refresh import TradeStore
from .silver import silver_from_latest

ALERTS = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("symbol", T.StringType()), T.StructField("alert_time", T.TimestampType()),
    T.StructField("value", T.DoubleType()), T.StructField("raised_at", T.TimestampType())])


def current_alerts(silver: DataFrame, candles: DataFrame, forecasts: DataFrame, as_of: str) -> DataFrame:
    """What each monitoring rule reports at ``as_of``: its name, the symbol, the time it speaks of and
    the value that set it off. Copies of one forecast give one alert."""
    reports = [
        ("stale_symbols", M.stale_symbols(silver, as_of, candles=candles), "last_trade_ts", "age_seconds"),
        ("lag_alerts", M.lag_alerts(silver), "window_start", "p95_lag_ms"),
        ("interval_breaches", M.interval_breaches(forecasts, candles), "ds", "close_price"),
        ("volume_spikes", M.volume_spikes(candles), "ts_15m", "ratio"),
        ("imbalance_alerts", M.imbalance_alerts(candles), "ts_15m", "taker_imbalance"),
        ("block_trade_alerts", M.block_trade_alerts(candles), "ts_1h", "block_trades"),
    ]
    alerts = None
    for kind, report, time, value in reports:
        rows = report.select(F.lit(kind).alias("kind"), "symbol", F.col(time).alias("alert_time"), F.col(value).cast("double").alias("value"))
        alerts = rows if alerts is None else alerts.union(rows)
    return alerts.groupBy("kind", "symbol", "alert_time").agg(F.max("value").alias("value"))


def read_alerts(store: TradeStore) -> DataFrame:
    if not path_exists(store.spark, store.path("alerts")):
        return store.spark.createDataFrame([], ALERTS)
    return store.spark.read.schema(ALERTS).parquet(store.path("alerts"))


def raise_alerts(store: TradeStore, forecasts: DataFrame, as_of: str) -> None:
    """Append the alerts of a refreshed store that its alert table doesn't hold yet.

    Alerts once raised are never changed or withdrawn. Running it again adds nothing, and after a
    run that died it adds what was missing. Have the scheduler run one at a time, after the refresh.
    """
    known = read_alerts(store).select(*[F.col(name).alias(f"known_{name}") for name in ("kind", "symbol", "alert_time")])
    same = ((F.col("kind") == F.col("known_kind")) & (F.col("alert_time") == F.col("known_alert_time"))
            & F.col("symbol").eqNullSafe(F.col("known_symbol")))
    alerts = current_alerts(silver_from_latest(store.latest()), store.candles(), forecasts, as_of)
    new = alerts.join(known, same, "left_anti").withColumn("raised_at", ts_literal(as_of))
    new.write.mode("append").parquet(store.path("alerts"))
