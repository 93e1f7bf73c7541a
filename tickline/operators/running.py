"""Running totals over a time-ordered table, computed without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order_col: str, value_col: str, out_col: str,
                  block_seconds: int = 86_400) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows up to this one in ``order_col``.

    A global running sum would need one sorted partition. Instead rows are cut into time
    blocks (days by default): each block's total is aggregated, the offsets of earlier
    blocks come from a running sum over the block totals (one row per block, so its size
    is set by the time span, not by the data), and the sum inside a block runs in a
    window partitioned by block.
    """
    block = F.floor(F.unix_seconds(F.col(order_col)) / F.lit(block_seconds)).cast("long")
    keyed = df.withColumn("_block", block)
    totals = keyed.groupBy("_block").agg(F.sum(value_col).alias("_block_total"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_block", F.coalesce(F.sum("_block_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    out = keyed.join(offsets, "_block", "inner").withColumn(
        out_col, F.col("_offset") + F.sum(value_col).over(inside))
    return out.drop("_block", "_offset")


def running_maximum(df: DataFrame, order_col: str, value_col: str, out_col: str, block: int) -> DataFrame:
    """For each value of ``order_col``, the greatest ``value_col`` of all rows up to and with it.

    ``order_col`` is a whole number. Rows are first reduced to one per value. These are cut into
    blocks of ``block`` consecutive values, so a task holds one block at a time, and one row per
    block carries the maximum of earlier blocks on.
    """
    peaks = df.groupBy(order_col).agg(F.max(value_col).alias("_peak")).withColumn("_block", F.floor(F.col(order_col) / F.lit(block)))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = peaks.groupBy("_block").agg(F.max("_peak").alias("_top")).select("_block", F.max("_top").over(before).alias("_earlier"))
    inside = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    return peaks.join(earlier, "_block").select(order_col, F.greatest("_earlier", F.max("_peak").over(inside)).alias(out_col))
