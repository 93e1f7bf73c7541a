"""Taker orders, rebuilt from the trades that filled them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import div, pct


def taker_orders(silver: DataFrame) -> DataFrame:
    """One row per taker order: trades of one symbol and side at the same millisecond.

    A large order takes several resting ones, and the feed shows each as a trade of its own. Fills
    are in the order of (cross_sequence, trade_id); ``price_change_pct`` is how far the order moved
    the price between its first and last fill.
    """
    order = F.struct("cross_sequence", "trade_id")
    fills = silver.groupBy("symbol", "side", "trade_ts").agg(
        F.count("*").alias("fills"), F.sum("quantity").alias("quantity"), F.sum("notional_usd").alias("notional_usd"),
        F.min_by("price", order).alias("first_price"), F.max_by("price", order).alias("last_price"),
        F.count_if(F.col("is_block_trade")).alias("block_fills"))
    return fills.select("symbol", "side", "trade_ts", "fills", "quantity", "notional_usd",
                        div(F.col("notional_usd"), F.col("quantity")).alias("avg_price"), "first_price", "last_price",
                        pct(F.col("last_price") - F.col("first_price"), F.col("first_price")).alias("price_change_pct"),
                        "block_fills")
