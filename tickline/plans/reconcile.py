"""Checks that derived tables agree with a plain reading of the landed trades.

``compare_stream_candles`` explains where streaming candles may differ from batch candles.
``refresh_counts`` counts what a refresh changed by comparing the states before and after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timebuckets import epoch_ms_to_ts, time_bucket
from ..operators.candles import build_candles
from ..operators.quality import DROP, trade_rules
from ..operators.running import running_maximum
from ..operators.trades import first_arrivals, type_trades, version_order
from ..schemas import CANDLE_COLUMNS, TYPED_COLUMNS
from .silver import validate

#: Arrival times are cut into blocks of this many milliseconds for the running maximum.
BLOCK_MS = 600_000


def unsettled_trades(typed: DataFrame, delay_ms: int) -> DataFrame:
    """Ids of the trades that a stream with this watermark delay may drop or take twice.

    These have versions whose event times lie more than the delay apart, or a version that is more
    than the delay behind the event time of a trade that arrived no later.
    """
    newest = running_maximum(typed, "ingested_at_ms", "trade_time_ms", "newest", BLOCK_MS)
    late = F.col("trade_time_ms") < F.col("newest") - delay_ms
    ids = typed.where("trade_id is not null").join(newest, "ingested_at_ms").groupBy("trade_id").agg(
        F.max(late).alias("late"), (F.max("trade_time_ms") - F.min("trade_time_ms")).alias("span"))
    return ids.where(F.col("late") | (F.col("span") > delay_ms)).select("trade_id")


def _close(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b) | (F.abs(a - b) <= 1e-9 * F.greatest(F.abs(a), F.abs(b)))


def compare_stream_candles(bronze: DataFrame, streamed: DataFrame, delay_ms: int = 300_000) -> DataFrame:
    """Streaming candles against batch candles over each trade's first arrival, for closed windows.

    One row per symbol and closed minute that holds a landed trade with an id: trades and volume on
    either side (0 without a candle), the number of ``unsettled_trades`` there, and whether the
    candles match in every column. They do wherever no trade is unsettled.
    """
    typed = type_trades(bronze)
    minute = F.struct(time_bucket("trade_ts", 60).alias("window_start"), "symbol")
    closed = typed.agg(F.max("trade_time_ms") - delay_ms).first()[0]
    unsettled = unsettled_trades(typed, delay_ms).withColumn("unsettled", F.col("trade_id"))
    held = (typed.where("trade_id is not null").select("trade_id", minute.alias("at")).distinct().join(unsettled, "trade_id", "left")
            .groupBy("at").agg(F.count("unsettled").alias("unsettled_trades")).select("at.*", "unsettled_trades"))
    held = held.where(F.unix_millis("window_start") + 60_000 <= F.lit(closed))

    side = lambda candles, name: candles.select(F.struct("window_start", "symbol").alias(f"{name}_at"), F.struct(*CANDLE_COLUMNS).alias(name))
    at = F.struct("window_start", "symbol")
    both = held.join(side(build_candles(validate(first_arrivals(typed))), "batch"), at.eqNullSafe(F.col("batch_at")), "left").join(
        side(streamed, "stream"), at.eqNullSafe(F.col("stream_at")), "left")
    alike = F.lit(True)
    for name, kind in streamed.dtypes:
        a, b = F.col(f"batch.{name}"), F.col(f"stream.{name}")
        alike = alike & (_close(a, b) if kind == "double" else a.eqNullSafe(b))
    of = lambda column, empty: F.coalesce(F.col(column), F.lit(empty))
    return both.select("window_start", "symbol", of("batch.trade_count", 0).alias("batch_trades"), of("stream.trade_count", 0).alias("stream_trades"),
                       of("batch.volume", 0.0).alias("batch_volume"), of("stream.volume", 0.0).alias("stream_volume"), "unsettled_trades",
                       F.coalesce(alike, F.lit(False)).alias("matches"))


#: The name of each silver rule in the counts of a refresh.
RULE_COUNTS = {"valid_price": "price_violations", "valid_quantity": "quantity_violations", "valid_side": "side_violations",
               "not_null_trade_id": "trade_id_violations"}


def refresh_counts(earlier: DataFrame, bronze: DataFrame) -> DataFrame:
    """What a refresh changed, from all bronze rows before it and all up to and with it.

    A trade's latest version has changed if it is new or any value differs (NULL equals NULL, NaN
    equals NaN). Returns one row: the changed rows, those that break each silver rule or any of them,
    and valid ones whose event time is after their arrival.
    """
    versions = type_trades(earlier).withColumn("known", F.lit(True)).union(type_trades(bronze).withColumn("known", F.lit(False)))
    latest = lambda of: F.max_by(F.when(of, F.struct(*TYPED_COLUMNS)), F.when(of, version_order()))
    states = versions.groupBy("trade_id").agg(latest(F.col("known")).alias("old"), latest(~F.col("known")).alias("new"))
    changed = states.where("not old <=> new").select("new.*")
    rules = [rule for rule in trade_rules() if rule.action == DROP]
    kept = F.lit(True)
    for rule in rules:
        kept = kept & rule.passes()
    return changed.agg(F.count(F.lit(1)).alias("changed_rows"), *[F.count_if(~rule.passes()).alias(RULE_COUNTS[rule.name]) for rule in rules],
                       F.count_if(~kept).alias("dropped_rows"),
                       F.count_if(kept & (F.col("trade_time_ms") > F.col("ingested_at_ms"))).alias("skewed_rows"))
