"""Landed tables of one folder, and the derived tables built from them.

The latest-version trade table (silver before its rules are applied) and the 1-minute
candle table are materialized once per snapshot of the landed bronze files, in the
shared folder named by ``spark.checkpoint.dir``. Every analysis then reads the candle
table with its ``date`` partition pruned, instead of re-deduplicating all trades.
"""

from __future__ import annotations

import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.candles import build_candles
from ..session import apply_session_conf, checkpoint_root, sized_shuffles
from ..sources.storage import files_for, listing, path_exists, read_stored, read_text, write_text, write_time_ordered
from .lookback import until_instant
from .silver import latest_versions, silver_from_latest, validate

LANDED_SCHEMAS = {
    "bronze_trades": schemas.BRONZE_TRADES,
    "feed_frames": schemas.FEED_FRAMES,
    "alt_feed_trades": schemas.ALT_FEED_TRADES,
    "price_forecasts": schemas.PRICE_FORECASTS,
    "instrument_changes": schemas.INSTRUMENT_CHANGES,
    "trailing_windows": schemas.TRAILING_WINDOWS,
}

_LATEST_SCHEMA = schemas.SILVER_TRADES

#: Expected candle-table bytes per bronze byte; a candle holds tens to thousands of
#: trades, so a twentieth is a generous upper bound used only to size output files.
CANDLE_SIZE_RATIO = 0.05


class TradeWarehouse:
    """Access to the landed tables under ``tables_dir`` and to the derived tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None,
                 layout: str = "range"):
        """``layout`` is the storage layout of the latest-trade table (see
        :func:`~tickline.sources.storage.write_time_ordered`): ``"range"`` gives disjoint
        per-file time ranges at the cost of a second shuffle; ``"local"`` saves that
        shuffle, which pays off once the table is very large."""
        apply_session_conf(spark)
        self.layout = layout
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.root = (root or f"{checkpoint_root(spark)}/tickline/warehouse").rstrip("/")

    # ---- landed tables ----------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.tables_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(LANDED_SCHEMAS[name]).parquet(self.path(name))

    def bronze(self) -> DataFrame:
        return self.read("bronze_trades")

    def forecasts(self) -> DataFrame:
        return self.read("price_forecasts")

    # ---- derived tables ---------------------------------------------------------------
    def _stored(self, name: str, source: str) -> bool:
        """Whether derived table ``name`` is there for the current snapshot of ``source``."""
        return path_exists(self.spark, f"{self.root}/{name}/{listing(self.spark, self.path(source))[0]}.ready")

    def _materialize(self, name: str, source: str, build: Callable[[], DataFrame], time_col: str,
                     size_ratio: float = 1.0, layout: str = "range") -> str:
        """Folder of derived table ``name`` for the current snapshot of ``source``.

        Built on first use: written to a fresh folder, then published by a small pointer
        file, so concurrent builders never write into each other's folder and readers
        only ever see complete tables. With the range layout the file count follows the
        source's size times ``size_ratio`` (the derived table's expected relative size).
        """
        fingerprint, source_bytes = listing(self.spark, self.path(source))
        pointer = f"{self.root}/{name}/{fingerprint}.ready"
        data_dir = read_text(self.spark, pointer)
        if not data_dir:
            data_dir = f"{self.root}/{name}/{fingerprint}-{uuid.uuid4().hex[:12]}"
            files = files_for(self.spark, int(source_bytes * size_ratio))
            with sized_shuffles(self.spark, source_bytes):
                write_time_ordered(build(), data_dir, time_col, files=files, layout=layout)
            if not write_text(self.spark, pointer, data_dir):
                data_dir = read_text(self.spark, pointer)
        return data_dir.strip()

    def latest_trades_path(self) -> str:
        """Folder of the latest version of every trade id (invalid winners included)."""
        def build() -> DataFrame:
            return latest_versions(self.bronze()).withColumn("silver_processed_at", F.current_timestamp())
        return self._materialize("latest_trades", "bronze_trades", build, "trade_ts", layout=self.layout)

    def latest_trades(self) -> DataFrame:
        """Latest version of every trade id, stored by trade date in time order."""
        return read_stored(self.spark, self.latest_trades_path(), _LATEST_SCHEMA)

    def silver(self, as_of: str | None = None) -> DataFrame:
        """Valid latest versions, with the ``date`` partition column; all, or those before ``as_of``."""
        silver = silver_from_latest(self.latest_trades())
        return silver.where(until_instant(as_of, "trade_ts", silver)) if as_of else silver

    def candles_path(self) -> str:
        def build() -> DataFrame:
            # storing every trade first would move them all once more, for a table a fraction of their size
            stored = self._stored("latest_trades", "bronze_trades")
            return build_candles(self.silver() if stored else validate(latest_versions(self.bronze())))
        return self._materialize("candles_1m", "bronze_trades", build, "window_start",
                                 size_ratio=CANDLE_SIZE_RATIO)

    def candles(self, as_of: str | None = None) -> DataFrame:
        """1-minute candles of the silver trades, with the ``date`` partition column; all, or those
        that begin before ``as_of``."""
        candles = read_stored(self.spark, self.candles_path(), schemas.CANDLES)
        return candles.where(until_instant(as_of, df=candles)) if as_of else candles
