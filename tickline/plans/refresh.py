"""Incremental refresh: new bronze rows -> stored silver -> stored 1-minute candles.

A refresh reads bronze as a stream with ``availableNow``, so the checkpoint hands each run only
the files added since the last one. Every micro-batch writes its tables to folders named by its
number and touches no others. A batch that was cut short is handed out again under the same
number, sees the same earlier batches, and replaces what it wrote. So the stream's checkpoint is
all that a refresh needs to recover, and a repeated batch records the same counts.

The tables, each with a ``batch`` level in its folders:

* ``trade_versions``, by trade date: the versions that became a trade's latest one in this batch,
  invalid ones included, so that a later revision is judged against the true latest version. A
  version that moves a trade to another date is also noted under the date it left. The latest
  version per trade id and date is then the state of that date, whatever happened elsewhere.
* ``trade_dates``, by a hash of the trade id: the date of each of these versions. It tells which
  dates to read for the stored versions of incoming ids.
* ``candles_1m``, by date: all candles of each date that the batch changed. The newest counts, which
  ``candle_batches`` names.
* ``refresh_metrics``: counts of changed and invalid rows.
* ``silver_changes``, with ``change_feed=True``: what happened to the silver row of each trade at
  each arrival (:mod:`tickline.plans.change_feed`).

A re-sent increment changes nothing, and the result equals a full rebuild. Run one refresh of a
store at a time; if two use one checkpoint, Spark stops the one that commits second.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timebuckets import date_literal, epoch_ms_to_ts, ts_literal, utc_date
from ..operators.candles import build_candles
from ..operators.forecast import forecast_close
from ..operators.quality import DROP, FAIL, trade_rules, violation_metrics
from ..operators.trades import dedup_latest, derived_columns, type_trades, version_order
from ..schemas import BRONZE_TRADES, CANDLES, FORECAST_FIELDS, SILVER_COLUMNS, SILVER_TRADES, with_date_partition
from ..session import initial_partitions, sized_shuffles
from ..sources.storage import file_names, listing, path_exists, read_stored, write_time_ordered
from ..streaming.latest import latest_version_changes
from ..streaming.sources import batch_dir, land_batch, read_stream, write_batch
from .analyses import kpis_24h
from .change_feed import CHANGE_IMAGES, change_images, read_changes
from .lookback import until_instant
from .silver import doubtful_trades, latest_versions, silver_from_latest, validate

BATCH = T.StructField("batch", T.LongType())
VERSIONS = T.StructType([*SILVER_TRADES.fields, T.StructField("moved", T.BooleanType()), BATCH, T.StructField("date", T.DateType())])
TRADE_DATES = T.StructType([T.StructField("trade_id", T.StringType()), T.StructField("date", T.DateType()), BATCH,
                            T.StructField("bucket", T.IntegerType())])
CANDLE_BATCHES = T.StructType([T.StructField("date", T.DateType()), T.StructField("has_candles", T.BooleanType()), BATCH])


def _in_dates(dates: list) -> Column:
    return F.col("date").isin([date_literal(d) for d in dates])


def _dates(df: DataFrame, column: str = "date") -> list:
    """The dates in a column; a few thousand at most."""
    return sorted(r[0] for r in df.select(column).where(F.col(column).isNotNull()).distinct().collect())


@dataclass
class TradeStore:
    """The stored trade versions and candles under ``root``.

    With ``strict=True`` the silver rules act in fail mode: a changed trade whose latest
    version violates a rule aborts the refresh before anything is written, naming the
    rule, and the store stays as it was.

    ``lookup`` chooses how the stored versions of incoming ids are found: ``"index"`` reads them from
    the dates that ``trade_dates`` names, ``"state"`` keeps the latest version of every id in keyed
    streaming state, with a Python function per id. ``buckets`` is the number of parts of that index
    and can't change over a store's life. ``layout`` is the storage layout of the trade versions
    (``"range"`` or ``"local"``, see :func:`~tickline.sources.storage.write_time_ordered`).

    ``change_feed=True`` also appends every insert, update and delete of a silver row to a feed table.
    It needs the index lookup.
    """
    spark: SparkSession
    root: str
    strict: bool = False
    lookup: str = "index"
    layout: str = "range"
    buckets: int = 32
    change_feed: bool = False

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # ---- reading ----------------------------------------------------------------------
    def _read(self, table: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        if not path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema).limit(0)
        rows = self.spark.read.schema(schema).parquet(self.path(table))
        return rows if before is None else rows.where(F.col("batch") < before)

    def latest(self, dates: list | None = None, before: int | None = None) -> DataFrame:
        """The latest version of each trade, with the ``date`` partition column; of some dates, or as
        it was before a batch.

        A batch stores a trade once per date, so only dates that several batches wrote to are merged."""
        versions = self._read("trade_versions", VERSIONS, before)
        versions = versions if dates is None else versions.where(_in_dates(dates))
        several = versions.groupBy("date").agg((F.min("batch") < F.max("batch")).alias("several")).where("several").collect()
        if several:
            merged = F.coalesce(_in_dates([r.date for r in several if r.date]), F.lit(False))
            merged = merged | F.col("date").isNull() if any(r.date is None for r in several) else merged
            versions = versions.where(~merged).unionByName(dedup_latest(versions.where(merged), "date", "trade_id"))
        return versions.where("not moved").select(*SILVER_COLUMNS, "date")

    def silver(self) -> DataFrame:
        return silver_from_latest(self.latest()).select(*SILVER_COLUMNS)

    def candles(self) -> DataFrame:
        """The candle table with its ``date`` partition column."""
        newest = self._read("candle_batches", CANDLE_BATCHES).groupBy("date").agg(F.max_by(F.struct("batch", "has_candles"), "batch").alias("b"))
        paths = [f"{batch_dir(self.path('candles_1m'), r.batch)}/date={r.date}"
                 for r in newest.where("b.has_candles").select("date", "b.batch").collect()]
        schema = with_date_partition(CANDLES)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path("candles_1m")).parquet(*paths).select(*schema.fieldNames())

    def metrics(self) -> DataFrame:
        """Counts of each batch: changed latest versions, those that violate each rule, those dropped,
        and those kept although their event time is after their arrival."""
        return self.spark.read.parquet(self.path("refresh_metrics")).drop("batch")

    def silver_changes(self) -> DataFrame:
        """Every insert, update and delete of a silver trade, one row per trade and arrival time."""
        return read_changes(self._read("silver_changes", CHANGE_IMAGES))

    # ---- refreshing ----------------------------------------------------------------------
    def refresh(self, bronze_path: str, max_files_per_trigger: int | None = None) -> None:
        """Merge every bronze file added since the last refresh; returns when done."""
        if self.change_feed and self.lookup != "index":
            raise ValueError("the change feed needs lookup='index'")
        bronze = read_stream(self.spark, bronze_path, BRONZE_TRADES, max_files_per_trigger)
        new_bytes = listing(self.spark, bronze_path)[1]  # at most
        if self.lookup == "state":
            writer = latest_version_changes(type_trades(bronze)).writeStream.outputMode("update").foreachBatch(self.apply_changes)
        elif self.lookup == "index":
            writer = bronze.writeStream.foreachBatch(self.merge)
        else:
            raise ValueError(f"unknown lookup {self.lookup!r}")
        with sized_shuffles(self.spark, new_bytes):
            writer.option("checkpointLocation", f"{self.root}/_checkpoints/bronze").trigger(availableNow=True).start().awaitTermination()

    def merge(self, bronze_rows: DataFrame, batch_id: int = 0) -> list:
        """Merge one increment of bronze rows; returns the dates that changed."""
        incoming = latest_versions(bronze_rows).drop(*derived_columns())
        if not self._has_batches(batch_id):
            if self.strict:  # nothing is stored, so a violation shows before all trades are shuffled
                with doubtful_trades(bronze_rows) as (_, doubtful):
                    validate(latest_versions(doubtful), FAIL).count()
            if self.change_feed:
                known = self._read("trade_versions", VERSIONS).limit(0)
                land_batch(change_images(type_trades(bronze_rows), known), self.path("silver_changes"), batch_id)
            return self.apply_changes(incoming.withColumn("previous_date", F.lit(None).cast("date")), batch_id)
        incoming.persist()
        try:
            if self.change_feed:
                known = self.stored_versions(incoming.select("trade_id"), batch_id)
                land_batch(change_images(type_trades(bronze_rows), known), self.path("silver_changes"), batch_id)
            stored = self.stored_versions(incoming.select("trade_id"), batch_id).select(
                F.col("trade_id").alias("stored_id"), version_order().alias("stored_order"), F.col("date").alias("previous_date"))
            newer = F.col("stored_order").isNull() | (version_order() > F.col("stored_order"))
            changes = incoming.join(stored, F.col("trade_id").eqNullSafe(F.col("stored_id")), "left").where(newer)
            return self.apply_changes(changes.drop("stored_id", "stored_order"), batch_id)
        finally:
            incoming.unpersist()

    def _has_batches(self, before: int) -> bool:
        """Whether trades were stored before a batch."""
        return any(name < batch_dir("", before).strip("/") for name in file_names(self.spark, self.path("trade_versions"))
                   if name.startswith("batch="))

    def stored_versions(self, ids: DataFrame, before: int) -> DataFrame:
        """The latest versions that trades had before a batch, for the given trade ids; only the dates
        that hold some are read."""
        rows = self.latest(_dates(self.trade_dates(ids, before)), before)
        return rows.join(ids, rows["trade_id"].eqNullSafe(ids["trade_id"]), "left_semi")

    def trade_dates(self, ids: DataFrame, before: int) -> DataFrame:
        """The dates where versions of these trades were stored before a batch, from the index parts
        that the ids hash to."""
        parts = [r[0] for r in ids.select(self._bucket()).distinct().collect()]
        index = self._read("trade_dates", TRADE_DATES, before).where(F.col("bucket").isin(parts))
        return index.join(ids, index["trade_id"].eqNullSafe(ids["trade_id"]), "left_semi")

    def _bucket(self) -> Column:
        return F.pmod(F.hash("trade_id"), F.lit(self.buckets)).alias("bucket")

    def apply_changes(self, changes: DataFrame, batch_id: int = 0) -> list:
        """Store changed latest versions, each with the date of the version it replaces, and the
        candles of all dates they touch."""
        changes = changes.drop(*derived_columns()).withColumn("date", utc_date(epoch_ms_to_ts("trade_time_ms"))).persist()
        try:
            if self.strict:
                validate(changes, FAIL).count()
            place = lambda date, moved: F.struct(F.col(date).alias("date"), F.lit(moved).alias("moved"))
            left = F.when(F.col("previous_date") != F.col("date"), F.array(place("date", False), place("previous_date", True)))
            placed = changes.withColumn("place", F.explode(F.coalesce(left, F.array(place("date", False)))))
            placed = placed.drop("date", "previous_date").select("*", "place.moved", "place.date").drop("place")
            write_time_ordered(placed, batch_dir(self.path("trade_versions"), batch_id), "trade_time_ms", layout=self.layout,
                               files=initial_partitions(self.spark), whole_table=True,
                               add={**derived_columns(), "silver_processed_at": F.current_timestamp()})
            (changes.select("trade_id", "date", self._bucket()).repartition("bucket").write.mode("overwrite")
                .option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(batch_dir(self.path("trade_dates"), batch_id)))
            self._record_metrics(changes, batch_id)
            dates = sorted({*_dates(changes), *_dates(changes, "previous_date")})
        finally:
            changes.unpersist()
        if dates:
            self._write_candles(dates, batch_id)
        return dates

    def _write_candles(self, dates: list, batch_id: int) -> None:
        silver = silver_from_latest(self.latest(dates, batch_id + 1))
        candles = build_candles(silver.drop("date")).withColumn("date", utc_date("window_start")).persist()
        write_time_ordered(candles, batch_dir(self.path("candles_1m"), batch_id), "window_start", whole_table=True)
        filled = _dates(candles)
        candles.unpersist()
        # from here on, readers take these candles
        write_batch(self.spark.createDataFrame([(d, d in filled) for d in dates], "date date, has_candles boolean"),
                    self.path("candle_batches"), batch_id)

    def _record_metrics(self, changed: DataFrame, batch_id: int) -> None:
        rules = trade_rules()
        kept, on_time = F.lit(True), F.lit(True)
        for rule in rules:
            if rule.action == DROP:
                kept = kept & rule.passes()
            else:
                on_time = on_time & rule.passes()
        counts = changed.agg(F.lit(batch_id).alias("batch_id"), F.count(F.lit(1)).alias("changed_rows"), *violation_metrics(rules),
                             F.count_if(~kept).alias("dropped_rows"), F.count_if(kept & ~on_time).alias("kept_event_after_ingest"))
        write_batch(counts, self.path("refresh_metrics"), batch_id)


def run_cycle(store: TradeStore, bronze_path: str, as_of: str) -> DataFrame:
    """One scheduled run: silver and candles from new bronze files, then the forecast made at ``as_of``.

    The forecast replaces the one before and is returned.
    """
    store.refresh(bronze_path)
    path = store.path("forecast")
    write_time_ordered(forecast_close(store.candles(), as_of), path, "ds", whole_table=True)
    return read_stored(store.spark, path, T.StructType(FORECAST_FIELDS))


def dashboard_kpis(store: TradeStore, as_of: str) -> DataFrame:
    """The dashboard's KPI row per symbol at ``as_of``, from the refreshed candle table."""
    candles = store.candles()
    return kpis_24h(candles.where(until_instant(as_of, df=candles)), as_of).select(ts_literal(as_of).alias("as_of"), "*")
