"""Which instruments move together: correlation of their hourly returns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.arith import div
from ..functions.timebuckets import time_bucket, to_micros, ts_literal
from .lookback import DEFAULT_AS_OF, since_instant, until_instant


def hourly_returns(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Return of each symbol in each hour after its first one, until ``as_of``.

    An hour without candles keeps the price before it, so its return is 0.
    """
    rows = candles.where(since_instant(f"{days} days", as_of, df=candles) & until_instant(as_of, df=candles)
                         & F.col("symbol").isNotNull() & (F.col("volume") > 0) & (F.col("trade_count") > 0))
    closes = rows.groupBy("symbol", time_bucket("window_start", 3600).alias("hour")).agg(F.max_by("close_price", "window_start").alias("price"))
    step = F.lit(timedelta(hours=1))
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    last = time_bucket(ts_literal(to_micros(as_of) - 1), 3600)
    until = F.coalesce(F.lead("hour").over(by_hour) - step, last)
    moved = div(F.col("price"), F.lag("price").over(by_hour)) - 1
    spans = closes.select("symbol", "hour", moved.alias("moved"), until.alias("until")).select(
        "symbol", "hour", "moved", F.explode(F.sequence("hour", "until", step)).alias("at"))
    value = F.when(F.col("at") == F.col("hour"), F.col("moved")).otherwise(F.lit(0.0))
    return spans.select("symbol", F.col("at").alias("hour"), value.alias("return")).where("return is not null")


def return_correlations(candles: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Pearson's correlation of the hourly returns of every two symbols over the hours that both have.

    NULL where either is constant. The join is on the hour, so its size depends on the number of
    symbols and hours, not of trades, and pairs are summed up before they are shuffled. Spark judges the
    join by its small input, so the hours are spread over all shuffle partitions here, not left to it.
    """
    parts = int(candles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    returns = hourly_returns(candles, as_of, days).repartition(parts, "hour")
    a = returns.select("hour", F.col("symbol").alias("symbol_a"), F.col("return").alias("a"))
    b = returns.select("hour", F.col("symbol").alias("symbol_b"), F.col("return").alias("b"))
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), div(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))))
    pairs = a.join(b.hint("merge"), "hour").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
    return pairs.agg(F.count(F.lit(1)).alias("hours"), F.when(varies, bounded).alias("correlation")).where("hours >= 2")
