"""Instrument reference data kept current from its out-of-order change feed.

The store holds three tables partitioned by a hash bucket of the symbol: the log of
distinct changes, the latest state per symbol (type 1) and the versioned history
(type 2). Applying a batch of changes rewrites only the buckets of the symbols it
touches; both derived tables are functions of the set of distinct changes, so applying
the same changes again leaves every table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import latest_state, version_history
from ..schemas import INSTRUMENT_CHANGES
from ..sources.storage import empty_partitions, path_exists

ATTRIBUTES = ["status", "tick_size", "lot_size", "min_notional", "base_coin", "quote_coin"]
TRACKED = ["status", "tick_size"]


def is_delete() -> Column:
    return F.col("op") == F.lit("DELETE")


def instrument_latest(changes: DataFrame) -> DataFrame:
    """Current reference data: one row per symbol whose last change is an upsert."""
    return latest_state(changes, ["symbol"], "changed_at", "landed_at", is_delete(), ATTRIBUTES)


def instrument_history(changes: DataFrame) -> DataFrame:
    """Versions with validity bounds; a new version starts when status or tick size changes."""
    return version_history(changes, ["symbol"], "changed_at", "landed_at", is_delete(), ATTRIBUTES, TRACKED)


def trades_by_version(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Trades, their value and their first and last time per symbol and instrument version.

    A trade belongs to the version in force at its time. Trades outside any listing form one
    more row per symbol, with NULL version columns. Versions of a symbol don't overlap, so no
    trade counts twice.
    """
    version = history.select(F.col("symbol").alias("listed"), "valid_from", "valid_to", "status", "tick_size")
    in_force = ((F.col("symbol") == F.col("listed")) & (F.col("valid_from") <= F.col("trade_ts"))
                & (F.col("valid_to").isNull() | (F.col("trade_ts") < F.col("valid_to"))))
    return silver.select("symbol", "trade_ts", "notional_usd").join(version, in_force, "left").groupBy(
        "symbol", "valid_from", "status", "tick_size").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("notional_usd").alias("notional_usd"),
        F.min("trade_ts").alias("first_trade_ts"), F.max("trade_ts").alias("last_trade_ts"))


@dataclass
class InstrumentStore:
    spark: SparkSession
    root: str
    buckets: int = 16

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("symbol"), F.lit(self.buckets)).cast("int")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._path(name))

    def changes(self) -> DataFrame:
        return self._read("changes").select(*INSTRUMENT_CHANGES.fieldNames())

    def latest(self) -> DataFrame:
        return self._read("latest").drop("bucket")

    def history(self) -> DataFrame:
        return self._read("history").drop("bucket")

    def apply(self, changes: DataFrame) -> list[int]:
        """Merge a batch of changes; returns the rewritten buckets."""
        incoming = changes.select(*INSTRUMENT_CHANGES.fieldNames()).withColumn("bucket", self._bucket())
        touched = sorted(r["bucket"] for r in incoming.select("bucket").distinct().collect())
        if not touched:
            return []
        if path_exists(self.spark, self._path("changes")):
            old = self._read("changes").filter(F.col("bucket").isin(touched))
            # the merged log overwrites the buckets it was read from, so its lineage is cut
            log = old.unionByName(incoming).dropDuplicates().checkpoint()
        else:
            log = incoming.dropDuplicates().persist()
        for name, df in (("changes", log),
                         ("latest", instrument_latest(log.drop("bucket"))),
                         ("history", instrument_history(log.drop("bucket")))):
            out = (df if "bucket" in df.columns else df.withColumn("bucket", self._bucket())).persist()
            (out.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket").parquet(self._path(name)))
            present = {r["bucket"] for r in out.select("bucket").distinct().collect()}
            empty_partitions(self.spark, self._path(name), "bucket", [b for b in touched if b not in present],
                             out.schema)
            out.unpersist()
        log.unpersist()
        return touched
