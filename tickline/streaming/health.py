"""Ingest heartbeat: arrivals per minute of arrival time, from bronze read as a stream.

Each micro-batch appends its per-window partial counts and last arrival to a parts
table (one folder per batch, overwritten on replay). The heartbeat table, stored by date, is
those parts merged per window, with a running total. A window that spans micro-batches (or late
files) is updated in place, so it is there once and whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.timebuckets import SECONDS_PER_DAY, epoch_ms_to_ts, time_bucket
from ..operators.running import running_total
from ..schemas import BRONZE_TRADES
from ..sources.storage import read_stored, write_time_ordered
from .sources import batch_dir, read_stream, write_batch

PARTS = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("last", T.StructType([
        T.StructField("ingested_at", T.LongType()),
        T.StructField("cross_sequence", T.LongType()),
        T.StructField("trade_id", T.StringType()),
        T.StructField("lag_ms", T.LongType()),
    ])),
])

HEARTBEAT = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("rate_per_sec", T.DoubleType()),
    T.StructField("last_lag_ms", T.LongType()),
    T.StructField("last_trade_id", T.StringType()),
])


def arrival_parts(bronze: DataFrame, every_seconds: int = 60) -> DataFrame:
    """Per window of arrival time: row count and the last arrival (greatest ingest time,
    then sequence, then trade id with NULL lowest) with its lag."""
    last = F.struct("ingested_at", "cross_sequence", "trade_id",
                    (F.col("ingested_at") - F.col("trade_time")).alias("lag_ms"))
    return (bronze.withColumn("window_start", time_bucket(epoch_ms_to_ts("ingested_at"), every_seconds))
                  .groupBy("window_start")
                  .agg(F.count(F.lit(1)).alias("rows"), F.max(last).alias("last")))


def heartbeat(parts: DataFrame, every_seconds: int = 60) -> DataFrame:
    merged = parts.groupBy("window_start").agg(F.sum("rows").alias("rows"), F.max("last").alias("last"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(every_seconds * 1_000_000))
    out = running_total(merged, "window_start", "rows", "total_rows")
    return out.select("window_start", end.alias("window_end"), "rows", "total_rows",
                      (F.col("rows") / F.lit(float(every_seconds))).alias("rate_per_sec"),
                      F.col("last.lag_ms").alias("last_lag_ms"), F.col("last.trade_id").alias("last_trade_id"))


def store_heartbeat(spark: SparkSession, path: str, batch_id: int, every_seconds: int = 60) -> None:
    """Bring the stored heartbeat up to date with the parts of one micro-batch.

    Running totals change from the first touched day on, so these days are written anew from all
    parts. Doing it twice gives the same table.
    """
    parts = spark.read.schema(PARTS).parquet(f"{path}/parts")
    first = spark.read.schema(PARTS).parquet(batch_dir(f"{path}/parts", batch_id)).agg(
        F.min(time_bucket("window_start", SECONDS_PER_DAY))).first()[0]
    if first is None:
        return
    before = parts.where(F.col("window_start") < F.lit(first)).agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    rows = heartbeat(parts.where(F.col("window_start") >= F.lit(first)), every_seconds)
    write_time_ordered(rows.withColumn("total_rows", F.col("total_rows") + F.lit(before)), f"{path}/heartbeat",
                       "window_start", files=1)


def start_ingest_health(spark: SparkSession, bronze_path: str, path: str, checkpoint: str,
                        every_seconds: int = 60, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the heartbeat table under ``path`` current with the files that land in ``bronze_path``."""
    bronze = read_stream(spark, bronze_path, BRONZE_TRADES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(arrival_parts(batch, every_seconds), f"{path}/parts", batch_id)
        store_heartbeat(batch.sparkSession, path, batch_id, every_seconds)

    writer = bronze.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_heartbeat(spark: SparkSession, path: str) -> DataFrame:
    """The stored heartbeat, one row per window."""
    return read_stored(spark, f"{path}/heartbeat", HEARTBEAT).select(*HEARTBEAT.fieldNames())
