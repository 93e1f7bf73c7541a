"""Typing of landed trades and the one-row-per-trade deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timebuckets import epoch_ms_to_ts


def type_trades(bronze: DataFrame) -> DataFrame:
    """Bronze rows -> typed trades.

    ``side`` is the upper-cased taker side, kept untrimmed (so a padded ``' Sell'`` stays
    invalid), ``notional_usd`` is price × quantity, and both epoch-ms columns are kept
    and also turned into timestamps. Stateless, so it works on batch and stream alike.
    """
    return bronze.select(
        F.col("trade_id").cast("string").alias("trade_id"),
        F.col("symbol"),
        F.col("price").cast("double").alias("price"),
        F.col("quantity").cast("double").alias("quantity"),
        (F.col("price").cast("double") * F.col("quantity").cast("double")).alias("notional_usd"),
        F.upper(F.col("taker_side")).alias("side"),
        F.col("trade_time").alias("trade_time_ms"),
        epoch_ms_to_ts("trade_time").alias("trade_ts"),
        F.col("ingested_at").alias("ingested_at_ms"),
        epoch_ms_to_ts("ingested_at").alias("ingested_ts"),
        F.col("cross_sequence"),
        F.col("is_block_trade"),
    )


def derived_columns() -> dict[str, Column]:
    """The columns of a typed trade that follow from its others. Leave them out of rows that are to be
    shuffled and add them afterwards."""
    return {"notional_usd": F.col("price") * F.col("quantity"), "trade_ts": epoch_ms_to_ts("trade_time_ms"),
            "ingested_ts": epoch_ms_to_ts("ingested_at_ms")}


#: Columns that settle versions still tied on time, arrival and sequence; such versions
#: should be copies, but a copy with a field lost in transit (NULL) must never win.
TIE_BREAK = ["symbol", "price", "quantity", "side", "is_block_trade"]


def version_order() -> Column:
    """Ordering of the versions of one trade: the greatest is the one that is kept.

    Greatest event time first, then the earliest arrival, then the smallest sequence
    number; remaining ties go to the greatest :data:`TIE_BREAK` values, NULL lowest.
    """
    return F.struct(
        F.col("trade_time_ms"),
        (-F.col("ingested_at_ms")).alias("neg_ingested_at_ms"),
        (-F.col("cross_sequence")).alias("neg_cross_sequence"),
        *[F.col(c) for c in TIE_BREAK],
    )


def arrival_order() -> Column:
    """Ordering of the versions of one trade by arrival: the first is the greatest, ties go to the latest version."""
    return F.struct((-F.col("ingested_at_ms")).alias("arrival"), F.col("trade_time_ms"),
                    (-F.col("cross_sequence")).alias("sequence"), *TIE_BREAK)


def _greatest(typed: DataFrame, order: Column, keys: tuple[str, ...]) -> DataFrame:
    """The whole row of each key that is greatest in ``order``.

    Each shuffled row holds its values and its place in the order. Derived columns are computed
    afterwards, and the values come in the sequence of the order, so that compression sees them as
    a repetition.
    """
    derived = {name: value for name, value in derived_columns().items() if name in typed.columns}
    values = [c for c in ["trade_time_ms", "ingested_at_ms", "cross_sequence", *TIE_BREAK] if c not in keys]
    values += [c for c in typed.columns if c not in {*keys, *values, *derived}]
    out = typed.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return out.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).withColumns(derived).select(*typed.columns)


def dedup_latest(typed: DataFrame, *keys: str) -> DataFrame:
    """One whole row per trade id, or per other ``keys`` (NULL keys form one group): the latest version.

    Written as a grouped ``max_by`` rather than a window, so Spark aggregates partially
    before the shuffle: a hot key (for instance the NULL id group) is reduced to one row
    per map task instead of being sent whole to one reducer.
    """
    return _greatest(typed, version_order(), keys or ("trade_id",))


def first_arrivals(typed: DataFrame) -> DataFrame:
    """The version of each trade that arrived first, ties going to the latest version; trades without
    an id are left out."""
    return _greatest(typed.where("trade_id is not null"), arrival_order(), ("trade_id",))


def revisions(typed: DataFrame) -> DataFrame:
    """The versions of each trade that were its latest one at some time, with ``superseded_ms``: the
    arrival of the version that took over (NULL for the one still in force).

    Trades without an id are left out. Of versions with one event time only the first to arrive can
    ever be the latest, so re-sent copies are reduced before the shuffle, and a trade's window holds
    one row per event time.
    """
    newer = Window.partitionBy("trade_id").orderBy(F.desc("trade_time_ms")).rowsBetween(Window.unboundedPreceding, -1)
    versions = dedup_latest(typed.where("trade_id is not null"), "trade_id", "trade_time_ms")
    return (versions.withColumn("superseded_ms", F.min("ingested_at_ms").over(newer))
                    .where("superseded_ms is null or ingested_at_ms < superseded_ms"))
