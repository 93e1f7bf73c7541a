"""Bronze to silver: typing, deduplication to one row per trade id, then validation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..operators.quality import DROP, FAIL, apply_expectations, expectation_report, trade_rules
from ..operators.trades import dedup_latest, type_trades
from ..schemas import SILVER_COLUMNS


def latest_versions(bronze: DataFrame) -> DataFrame:
    """Typed bronze reduced to the latest version of each trade id, before validation."""
    return dedup_latest(type_trades(bronze))


def validate(latest: DataFrame, action: str = DROP, observation: Observation | None = None) -> DataFrame:
    """Apply the silver rules to deduplicated rows.

    The rules act after deduplication, so a trade whose latest version is invalid is
    removed even if an older version was valid. With ``action='fail'`` the first
    violation aborts the job and names the rule.
    """
    rules = [r.with_action(action) if r.action == DROP else r for r in trade_rules()]
    return apply_expectations(latest, rules, observation)


@contextmanager
def doubtful_trades(bronze: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Within the block, the bronze rows split into those of trades that can't violate a silver rule, and the others.

    A trade's latest version is one of its versions, so only trades with some violating version are in
    doubt, and only they need deduplication to find out. They are told by a short hash of their ids,
    which stays small enough to send to every task; a trade that shares its hash with another is in
    doubt too.
    """
    valid = reduce(and_, [r.passes() for r in trade_rules() if r.action == DROP])
    hashes = type_trades(bronze).where(~valid).select(F.hash("trade_id").alias("id_hash")).distinct().persist()
    try:
        hashes.count()  # its measured size decides how it is joined
        doubtful = F.hash("trade_id") == F.col("id_hash")
        yield bronze.join(hashes, doubtful, "left_anti"), bronze.join(hashes, doubtful, "left_semi")
    finally:
        hashes.unpersist()


def build_silver(bronze: DataFrame, processed_at: Column | None = None, action: str = DROP,
                 observation: Observation | None = None) -> DataFrame:
    """The silver trades: one valid row per trade id, stamped with the run time."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    valid = validate(latest_versions(bronze), action, observation)
    return valid.withColumn("silver_processed_at", stamp).select(*SILVER_COLUMNS)


def silver_from_latest(latest: DataFrame, action: str = DROP) -> DataFrame:
    """Silver rows from a stored table of latest versions (which keeps invalid winners)."""
    cols = SILVER_COLUMNS + (["date"] if "date" in latest.columns else [])
    return validate(latest, action).select(*cols)


def quality_report(bronze: DataFrame) -> DataFrame:
    """Pass and fail counts of every silver rule over the deduplicated rows."""
    return expectation_report(latest_versions(bronze), trade_rules())


def realtime_trades(silver: DataFrame) -> DataFrame:
    """Silver without its processing stamp, plus ``lag_ms`` = arrival − event time."""
    return silver.select(
        "trade_id", "symbol", "price", "quantity", "side", "is_block_trade", "cross_sequence",
        "trade_time_ms", "ingested_at_ms", "trade_ts", "ingested_ts", "notional_usd",
        (F.col("ingested_at_ms") - F.col("trade_time_ms")).alias("lag_ms"))


def strict_silver(bronze: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver in fail mode: any rule violation aborts the job instead of dropping rows."""
    return build_silver(bronze, processed_at, action=FAIL)

