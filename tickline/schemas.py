"""Explicit schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE_TRADES = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("taker_side", T.StringType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("cross_sequence", T.LongType()),
    T.StructField("is_block_trade", T.BooleanType()),
    T.StructField("ingested_at", T.LongType()),
])

FEED_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

ALT_FEED_TRADES = T.StructType([
    T.StructField("trade_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DecimalType(18, 8)),
    T.StructField("quantity", T.DecimalType(18, 8)),
    T.StructField("buyer_order_id", T.LongType()),
    T.StructField("seller_order_id", T.LongType()),
    T.StructField("trade_time", T.LongType()),
    T.StructField("is_buyer_maker", T.BooleanType()),
    T.StructField("ingested_at", T.LongType()),
])

PRICE_FORECASTS = T.StructType([
    T.StructField("ds", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("y_forecast", T.DoubleType()),
    T.StructField("y_lower", T.DoubleType()),
    T.StructField("y_upper", T.DoubleType()),
])

INSTRUMENT_CHANGES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("op", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("lot_size", T.DoubleType()),
    T.StructField("min_notional", T.DoubleType()),
    T.StructField("base_coin", T.StringType()),
    T.StructField("quote_coin", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

TRAILING_WINDOWS = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("minutes", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
])

TYPED_TRADE_FIELDS = [
    T.StructField("trade_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("notional_usd", T.DoubleType()),
    T.StructField("side", T.StringType()),
    T.StructField("trade_time_ms", T.LongType()),
    T.StructField("trade_ts", T.TimestampType()),
    T.StructField("ingested_at_ms", T.LongType()),
    T.StructField("ingested_ts", T.TimestampType()),
    T.StructField("cross_sequence", T.LongType()),
    T.StructField("is_block_trade", T.BooleanType()),
]
TYPED_TRADES = T.StructType(TYPED_TRADE_FIELDS)
TYPED_COLUMNS = [f.name for f in TYPED_TRADE_FIELDS]

SILVER_TRADES = T.StructType(TYPED_TRADE_FIELDS + [
    T.StructField("silver_processed_at", T.TimestampType()),
])
SILVER_COLUMNS = [f.name for f in SILVER_TRADES.fields]

CANDLE_FIELDS = [
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()),
    T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("notional_usd", T.DoubleType()),
    T.StructField("trade_count", T.LongType()),
    T.StructField("buy_volume", T.DoubleType()),
    T.StructField("sell_volume", T.DoubleType()),
    T.StructField("taker_imbalance", T.DoubleType()),
    T.StructField("block_trade_count", T.LongType()),
]
CANDLES = T.StructType(CANDLE_FIELDS)
CANDLE_COLUMNS = [f.name for f in CANDLE_FIELDS]

FORECAST_FIELDS = [
    T.StructField("ds", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("y_forecast", T.DoubleType()),
    T.StructField("y_lower", T.DoubleType()),
    T.StructField("y_upper", T.DoubleType()),
]
FORECAST_COLUMNS = [f.name for f in FORECAST_FIELDS]

#: Every stored table is partitioned by the UTC date of its event time.
DATE_PARTITION = T.StructField("date", T.DateType())


def with_date_partition(schema: T.StructType) -> T.StructType:
    """The schema of a stored table: its columns plus the ``date`` partition column."""
    return T.StructType(list(schema.fields) + [DATE_PARTITION])
