"""Inserts, updates and deletes of the silver trades, for consumers that follow corrections.

Each increment gives, per trade and arrival time, the silver row before and after. A side is NULL
where silver had no row: the trade was new, or its latest version invalid. Increments must come in
order of arrival, but one instant may be cut across several. Reading joins such parts: the first
row before and the last row after count. So the feed doesn't depend on how arrivals were batched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timebuckets import epoch_ms_to_ts
from ..operators.quality import DROP, trade_rules
from ..operators.trades import derived_columns, revisions, version_order
from ..schemas import TYPED_TRADES

ROW_COLUMNS = ["symbol", "price", "quantity", "notional_usd", "side", "trade_ts", "cross_sequence", "is_block_trade"]
_ROW = T.StructType([TYPED_TRADES[name] for name in ROW_COLUMNS])
CHANGE_IMAGES = T.StructType([
    T.StructField("trade_id", T.StringType()), T.StructField("changed_at", T.TimestampType()),
    T.StructField("before", _ROW), T.StructField("after", _ROW), T.StructField("batch", T.LongType())])


def _silver_row() -> Column:
    """The version's silver row, NULL if it breaks a rule."""
    valid = F.lit(True)
    for rule in trade_rules():
        if rule.action == DROP:
            valid = valid & rule.passes()
    return F.when(valid, F.struct(*ROW_COLUMNS))


def change_images(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Silver rows before and after each arrival in ``typed`` that changed them.

    ``known`` holds the latest version that each of these trades had before, invalid ones included.
    Re-sent copies and older versions give no row.
    """
    stored = known.select(F.col("trade_id").alias("known_id"), version_order().alias("known_order"), _silver_row().alias("known_row"))
    newer = F.col("known_order").isNull() | (version_order() > F.col("known_order"))
    arrived = typed.join(stored, F.col("trade_id") == F.col("known_id"), "left").where(newer).drop("known_id", "known_order")
    in_order = Window.partitionBy("trade_id").orderBy("trade_time_ms")
    first = F.row_number().over(in_order) == 1
    rows = revisions(arrived.drop(*derived_columns())).withColumns(derived_columns()).withColumn("after", _silver_row())
    images = rows.select("trade_id", epoch_ms_to_ts("ingested_at_ms").alias("changed_at"),
                         F.when(first, F.col("known_row")).otherwise(F.lag("after").over(in_order)).alias("before"), "after")
    return images.where("before is not null or after is not null")


def _in_several_batches(images: DataFrame) -> Column | None:
    """Whether a row's arrival time may be in other batches too; None if no row's is."""
    at = F.unix_micros("changed_at")
    spans = images.groupBy("batch").agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count_if(at.isNull()).alias("unknown")).collect()
    shared = F.col("changed_at").isNull() if any(s.unknown for s in spans) else None
    reach = None
    for first, last in sorted((s.first, s.last) for s in spans if s.first is not None):
        if reach is not None and first <= reach:
            overlap = at.between(first, min(last, reach))
            shared = overlap if shared is None else shared | overlap
        reach = last if reach is None else max(reach, last)
    return None if shared is None else F.coalesce(shared, F.lit(False))


def read_changes(images: DataFrame) -> DataFrame:
    """One row per trade and arrival time: ``change`` is insert, update or delete, the other columns
    are the new row's values, for a delete the removed row's.

    A batch has one row per trade and arrival time, so only times that several batches hold are joined."""
    columns, shared = ["trade_id", "changed_at", "before", "after"], _in_several_batches(images)
    ends = images.select(*columns)
    if shared is not None:
        joined = images.where(shared).groupBy("trade_id", "changed_at").agg(
            F.min_by("before", "batch").alias("before"), F.max_by("after", "batch").alias("after"))
        ends = images.where(~shared).select(*columns).union(joined)
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return (ends.where("not before <=> after")
                .select("trade_id", "changed_at", change.alias("change"), F.coalesce("after", "before").alias("row"))
                .select("trade_id", "changed_at", "change", "row.*"))
