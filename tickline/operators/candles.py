"""OHLCV and order-flow candles, built from trades or rolled up from finer candles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.arith import div
from ..functions.timebuckets import MICROS_PER_SECOND, time_bucket
from ..schemas import CANDLE_COLUMNS


def trade_order() -> Column:
    """Deterministic order of trades inside a window: time, then sequence, then id."""
    return F.struct(F.col("trade_time_ms"), F.col("cross_sequence"), F.col("trade_id"))


def _window_start_from_ms(ms: Column, seconds: int) -> Column:
    step = F.lit(seconds * 1000)
    return F.timestamp_millis(ms - F.pmod(ms, step))


def candle_aggregates() -> list[Column]:
    """The aggregate columns of a candle over the trades of one window and symbol."""
    order = trade_order()
    volume = F.sum("quantity")
    buy = F.sum(F.when(F.col("side") == "BUY", F.col("quantity")).otherwise(F.lit(0.0)))
    sell = F.sum(F.when(F.col("side") == "SELL", F.col("quantity")).otherwise(F.lit(0.0)))
    notional = F.sum("notional_usd")
    return [
        F.min_by("price", order).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", order).alias("close_price"),
        div(notional, volume).alias("vwap"),
        volume.alias("volume"),
        notional.alias("notional_usd"),
        F.count(F.lit(1)).alias("trade_count"),
        buy.alias("buy_volume"),
        sell.alias("sell_volume"),
        div(buy - sell, volume).alias("taker_imbalance"),
        F.count_if(F.col("is_block_trade")).alias("block_trade_count"),
    ]


def build_candles(trades: DataFrame, seconds: int = 60) -> DataFrame:
    """Tumbling, epoch-aligned, half-open windows per symbol over silver trades.

    Empty windows give no row and a NULL symbol forms its own group. Open and close
    follow :func:`trade_order`; buy and sell volume are 0 (not NULL) when a side is
    absent; a NULL block flag counts as not a block trade. Grouping on (window, symbol)
    with partial aggregation keeps a hot symbol from landing in one task.
    """
    start = _window_start_from_ms(F.col("trade_time_ms"), seconds)
    out = trades.groupBy(start.alias("window_start"), F.col("symbol")).agg(*candle_aggregates())
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * MICROS_PER_SECOND))
    return out.withColumn("window_end", end).select(*CANDLE_COLUMNS)


def build_candles_on_window(trades: DataFrame, every: str = "1 minute") -> DataFrame:
    """:func:`build_candles` grouped on ``window(trade_ts)``, the form a streaming
    aggregation with an event-time watermark needs."""
    out = trades.groupBy(F.window("trade_ts", every).alias("w"), F.col("symbol")).agg(*candle_aggregates())
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *[c for c in CANDLE_COLUMNS if c not in ("window_start", "window_end")])


def rollup_candles(candles: DataFrame, seconds: int) -> DataFrame:
    """Coarser candles from finer ones; equal to building them from the trades directly.

    Only the additive parts and the first/last/extreme prices are combined; vwap and
    imbalance are recomputed from the sums.
    """
    bucket = time_bucket("window_start", seconds)
    volume = F.sum("volume")
    notional = F.sum("notional_usd")
    buy = F.sum("buy_volume")
    sell = F.sum("sell_volume")
    out = candles.groupBy(bucket.alias("window_start"), F.col("symbol")).agg(
        F.min_by("open_price", "window_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "window_start").alias("close_price"),
        div(notional, volume).alias("vwap"),
        volume.alias("volume"),
        notional.alias("notional_usd"),
        F.sum("trade_count").alias("trade_count"),
        buy.alias("buy_volume"),
        sell.alias("sell_volume"),
        div(buy - sell, volume).alias("taker_imbalance"),
        F.sum("block_trade_count").alias("block_trade_count"),
    )
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(seconds * MICROS_PER_SECOND))
    return out.withColumn("window_end", end).select(*CANDLE_COLUMNS)

