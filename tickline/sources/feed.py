"""Decoding of landed feed frames and mapping of the second feed layout onto bronze.

Both functions are stateless projections, so they run unchanged on batch and streaming
DataFrames. Frames are parsed with ``from_json`` (JVM-side); trade items are decoded as
``map<string,string>`` because their keys ``s`` and ``S`` differ only by case and would
be ambiguous as struct fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Topic prefix of trade frames.
TRADE_TOPIC_PREFIX = "publicTrade."

#: Item keys of a trade and the bronze column each one fills.
ITEM_KEYS = {"i": "trade_id", "s": "symbol", "p": "price", "v": "quantity", "S": "taker_side",
             "T": "trade_time", "seq": "cross_sequence"}
NUMERIC_KEYS = {"p": "double", "v": "double", "T": "bigint", "seq": "bigint"}

_FRAME = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])
_ITEM = T.MapType(T.StringType(), T.StringType())

BRONZE_COLUMNS = ["trade_id", "symbol", "price", "quantity", "taker_side", "trade_time",
                  "cross_sequence", "is_block_trade", "ingested_at"]
REJECTS = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("reason", T.StringType()),
    T.StructField("content", T.StringType()),
])


def _parse(frames: DataFrame) -> DataFrame:
    opts = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    return frames.select("frame_id", "received_at", "payload",
                         F.from_json("payload", _FRAME, opts).alias("j"))


def _item_problem(item: Column) -> Column:
    """The first reason an item cannot become a trade row, or NULL when it can."""
    expr = None
    for key in ITEM_KEYS:
        cond = ~F.map_contains_key(item, key)
        reason = F.lit(f"missing {key}")
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    for key, typ in NUMERIC_KEYS.items():
        cond = item[key].try_cast(typ).isNull()
        reason = F.lit(f"{key} is not a number")
        expr = expr.when(cond, reason)
    return expr


def decode_frames(frames: DataFrame) -> DataFrame:
    """Frames -> one row per trade item, plus a ``reject_reason`` column.

    Rows with a NULL ``reject_reason`` are bronze trades; the others are malformed frames
    (``reason='malformed frame'``, one row per frame) or unusable items. Acks, pongs,
    other topics and frames with empty or missing ``data`` give no rows at all. Text is
    kept as sent; ``'NaN'`` is a number, ``'n/a'`` and ``''`` are not.
    """
    data = F.col("j.data")
    entry = lambda content, reason: F.struct(content.alias("content"), F.lit(reason).cast("string").alias("reason"))
    elements = F.from_json(data, T.ArrayType(T.StringType()))
    is_trades = F.col("j.topic").startswith(TRADE_TOPIC_PREFIX) & F.ltrim(data).startswith("[")
    entries = (F.when(F.col("j._corrupt").isNotNull(), F.array(entry(F.col("payload"), "malformed frame")))
               .when(is_trades, F.coalesce(F.transform(elements, lambda e: entry(e, None)),
                                           F.array(entry(data, "data is not a list")))))
    # each element is parsed on its own, so a bad one takes no good ones along
    items = _parse(frames).select("frame_id", "received_at", F.explode(entries).alias("entry")).select(
        "frame_id", "received_at", F.when(F.col("entry.reason").isNull(), F.from_json("entry.content", _ITEM)).alias("item"),
        F.col("entry.reason").alias("reason"), F.col("entry.content").alias("content"))
    problem = F.when(F.col("item").isNull(), "item is not an object").otherwise(_item_problem(F.col("item")))
    return items.select("frame_id", "received_at", "item", F.coalesce("reason", problem).alias("reject_reason"), "content")


def items_to_bronze(decoded: DataFrame) -> DataFrame:
    """The valid items of :func:`decode_frames` in the bronze trade layout."""
    return decoded.filter(F.col("reject_reason").isNull()).select(*_bronze_columns())


def _bronze_columns() -> list[Column]:
    item = F.col("item")
    return [
        item["i"].alias("trade_id"),
        item["s"].alias("symbol"),
        item["p"].try_cast("double").alias("price"),
        item["v"].try_cast("double").alias("quantity"),
        item["S"].alias("taker_side"),
        item["T"].try_cast("bigint").alias("trade_time"),
        item["seq"].try_cast("bigint").alias("cross_sequence"),
        F.coalesce(item["BT"].try_cast("boolean"), F.lit(False)).alias("is_block_trade"),
        F.unix_millis("received_at").alias("ingested_at"),
    ]


def feed_rows(decoded: DataFrame) -> DataFrame:
    """All items of :func:`decode_frames` in one narrow table: the bronze columns, and those of the rejects.

    ``reason`` and ``content`` are NULL for trades, so that a copy kept for several writes doesn't
    hold the text of every frame.
    """
    reason = F.col("reject_reason")
    return decoded.select(*_bronze_columns(), "frame_id", "received_at", reason.alias("reason"),
                          F.when(reason.isNotNull(), F.col("content")).alias("content"))


def rejects(decoded: DataFrame) -> DataFrame:
    """Malformed frames and unusable items with the frame id and the reason."""
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "frame_id", "received_at", F.col("reject_reason").alias("reason"), "content")


def alt_feed_to_bronze(alt: DataFrame) -> DataFrame:
    """Second feed layout -> bronze: integer ids as text, decimals as doubles, and the
    taker side from the buyer-is-maker flag (a resting buyer means the taker sold)."""
    maker = F.col("is_buyer_maker")
    return alt.select(
        F.col("trade_id").cast("string").alias("trade_id"),
        F.col("symbol"),
        F.col("price").cast("double").alias("price"),
        F.col("quantity").cast("double").alias("quantity"),
        F.when(maker, F.lit("SELL")).when(~maker, F.lit("BUY")).alias("taker_side"),
        F.col("trade_time"),
        F.col("trade_id").alias("cross_sequence"),
        F.lit(False).alias("is_block_trade"),
        F.col("ingested_at"),
    )
