"""Ingest-lag percentiles over long spans, from small hourly summaries instead of the trades.

Each symbol and hour of arrival has one row with the number of trades, the greatest lag and a KLL
sketch of all lags. Sketches of any hours merge to one with the same error bound, so a dashboard
asks for a day or a month without a second look at the trades.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timebuckets import MICROS_PER_SECOND, SECONDS_PER_DAY, time_bucket, to_micros, ts_literal
from .lookback import DEFAULT_AS_OF
from .silver import realtime_trades

HOUR = 3600

#: Size of a sketch. Ranks are then off by some 0.15 % of the rows; fewer rows than this are exact.
SKETCH_SIZE = 4000

LAG_SUMMARIES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("trades", T.LongType()),
    T.StructField("max_lag_ms", T.LongType()),
    T.StructField("lags", T.BinaryType()),
])


def lag_summaries(silver: DataFrame) -> DataFrame:
    """One row per symbol and hour of arrival: trades, greatest lag, and a sketch of the lags."""
    return realtime_trades(silver).groupBy("symbol", time_bucket("ingested_ts", HOUR).alias("hour")).agg(
        F.count("*").alias("trades"), F.max("lag_ms").alias("max_lag_ms"),
        F.kll_sketch_agg_bigint("lag_ms", SKETCH_SIZE).alias("lags"))


def lag_over_spans(summaries: DataFrame, as_of: str = DEFAULT_AS_OF, span_days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Trades and lag percentiles per symbol over the last days before ``as_of``, a full hour.

    Percentiles are lags that occurred. Their rank is off by less than 1 % of the trades.
    """
    end = to_micros(as_of)
    if end % (HOUR * MICROS_PER_SECOND):
        raise ValueError(f"summaries are hourly, so as_of must be a full hour, not {as_of}")
    start = lambda days: ts_literal(end - days * SECONDS_PER_DAY * MICROS_PER_SECOND)
    recent = summaries.where((F.col("hour") >= start(max(span_days))) & (F.col("hour") < ts_literal(end)))
    spans = F.array_compact(F.array(*[F.when(F.col("hour") >= start(days), F.lit(days)) for days in span_days]))
    merged = recent.withColumn("span_days", F.explode(spans)).groupBy("symbol", "span_days").agg(
        F.sum("trades").alias("trades"), F.max("max_lag_ms").alias("max_lag_ms"),
        F.kll_merge_agg_bigint("lags", SKETCH_SIZE).alias("lags"))
    at = lambda p: F.kll_sketch_get_quantile_bigint("lags", F.lit(p))
    return merged.select("symbol", "span_days", "trades", at(0.5).alias("p50_lag_ms"), at(0.95).alias("p95_lag_ms"),
                         at(0.99).alias("p99_lag_ms"), "max_lag_ms")
