"""Candles that changed after they were first published."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.candles import candle_aggregates
from ..operators.trades import revisions, type_trades
from .silver import validate

#: Columns that make a candle differ. The imbalance follows from the volumes.
COMPARED = ["open_price", "high_price", "low_price", "close_price", "vwap", "volume", "notional_usd", "trade_count",
            "buy_volume", "sell_volume", "block_trade_count"]


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b) & (F.abs(a - b) > 1e-9 * F.greatest(F.abs(a), F.abs(b)))


def candle_restatements(bronze: DataFrame, refresh_seconds: int = 300) -> DataFrame:
    """1-minute candles whose published and final forms differ, because trades arrived late or were revised.

    A candle is published by the first refresh at or after its end, from the rows that had arrived
    before it. Each version of a trade is valid from its arrival until a newer one arrives, which
    tells in one pass whether it counts for the published candle, the final one or both.
    """
    minute = F.col("trade_time_ms") - F.pmod("trade_time_ms", F.lit(60_000))
    step = F.lit(refresh_seconds * 1000)
    published_ms = minute + 60_000 + F.pmod(-(minute + 60_000), step)
    final = F.col("superseded_ms").isNull()
    published = (F.col("ingested_at_ms") < published_ms) & (final | (F.col("superseded_ms") >= published_ms))
    form = F.explode(F.array_compact(F.array(F.when(published, "published"), F.when(final, "final"))))
    trades = validate(revisions(type_trades(bronze))).select("*", F.timestamp_millis(minute).alias("window_start"), form.alias("form"))
    candles = trades.groupBy("window_start", "symbol", "form").agg(*candle_aggregates())
    candle = lambda name: F.max(F.when(F.col("form") == name, F.struct(*COMPARED))).alias(name)
    both = candles.groupBy("window_start", "symbol").agg(candle("published"), candle("final"))

    changed = F.lit(False)
    for name in COMPARED:
        changed = changed | _differs(F.col(f"published.{name}"), F.col(f"final.{name}"))
    kind = (F.when(F.col("published").isNull(), "added").when(F.col("final").isNull(), "removed").when(changed, "changed"))
    values = [F.col(f"{side}.{column}").alias(f"{side}_{name}") for column, name in
              [("close_price", "close"), ("volume", "volume"), ("trade_count", "trades")] for side in ("published", "final")]
    return both.select("window_start", "symbol", kind.alias("kind"), *values).where("kind is not null")
