"""Small builders for hand-made test tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickline import schemas


def ms(text: str) -> int:
    """Epoch milliseconds of a UTC time written ``YYYY-MM-DD HH:MM:SS[.fff]``."""
    dt = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return int(round(dt.timestamp() * 1000))


def bronze(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (trade_id, symbol, price, quantity, side, trade_time, seq, block, ingested_at)."""
    return spark.createDataFrame(rows, schemas.BRONZE_TRADES)


def trade(tid, t, seq, price, qty, side="Buy", block=False, symbol="AAAUSDT", lag=100, ingested=None):
    tt = ms(t) if isinstance(t, str) else t
    return (tid, symbol, float(price) if price is not None else None, float(qty) if qty is not None else None,
            side, tt, seq, block, ingested if ingested is not None else tt + lag)
