"""How far the second feed's prices are from those of the first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.arith import pct
from ..functions.timebuckets import utc_date
from ..operators.asof import latest_before

#: A price older than this many milliseconds no longer counts.
STALE_AFTER = 5 * 60_000


def cross_feed_prices(first: DataFrame, second: DataFrame) -> DataFrame:
    """Trades of the ``second`` silver table against the price that ``first`` showed at that moment.

    One row per symbol and UTC date: all trades, those with a fresh price in the first feed, and the
    mean and greatest gap of these in percent of that price.
    """
    matched = latest_before(second.select("symbol", "trade_time_ms", "trade_ts", "price"), first, key="symbol", time="trade_time_ms",
                            order=["cross_sequence", "trade_id"], value="price", within=STALE_AFTER, out="prevailing")
    gap = pct(F.col("price") - F.col("prevailing"), F.col("prevailing"))
    return matched.groupBy("symbol", utc_date("trade_ts").alias("date")).agg(
        F.count("*").alias("trades"), F.count("prevailing").alias("matched_trades"),
        F.avg(gap).alias("mean_gap_pct"), F.max(F.abs(gap)).alias("max_abs_gap_pct"))
