"""Landed feed frames (and the second feed layout) to the bronze table, as streams.

The feed job decodes each micro-batch once and writes its trades to bronze and its
malformed frames and unusable items to a rejects table. Each write goes to a folder of its feed
and micro-batch, so several feeds can share one bronze table, and a batch replayed after a
failure lands once; the checkpoint records which files were consumed, so a restarted job neither
loses nor repeats frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import ALT_FEED_TRADES, FEED_FRAMES
from ..sources.feed import BRONZE_COLUMNS, REJECTS, alt_feed_to_bronze, decode_frames, feed_rows
from .sources import land_batch, read_stream


def _trigger(writer, available_now: bool, every: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every or "1 minute")


def feed_folder(bronze_path: str, feed: str) -> str:
    """Where a feed's micro-batches lie within the bronze table."""
    return f"{bronze_path.rstrip('/')}/feed={feed}"


def spread_frames(frames: DataFrame, chars_per_task: int = 16 << 20) -> DataFrame:
    """The frames dealt over tasks by the length of their text.

    A Parquet row group is read by one task and can hold any number of frames, whose trades take far more room than the
    packed text. Frames that fit one task are left where they are.
    """
    tasks = -(-(frames.agg(F.sum(F.length("payload"))).first()[0] or 0) // chars_per_task)
    return frames.repartition(tasks, "frame_id", "received_at") if tasks > 1 else frames


def ingest_feed(spark: SparkSession, frames_path: str, bronze_path: str, rejects_path: str,
                checkpoint: str, available_now: bool = True, every: str | None = None,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the feed-to-bronze stream; returns the running query."""
    frames = read_stream(spark, frames_path, FEED_FRAMES, max_files_per_trigger)

    def write(landed: DataFrame, batch_id: int) -> None:
        batch = feed_rows(decode_frames(spread_frames(landed))).persist()
        try:
            land_batch(batch.where("reason is null").select(*BRONZE_COLUMNS), feed_folder(bronze_path, "frames"), batch_id)
            land_batch(batch.where("reason is not null").select(*REJECTS.fieldNames()), rejects_path, batch_id)
        finally:
            batch.unpersist()

    writer = frames.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()


def ingest_alt_feed(spark: SparkSession, alt_path: str, bronze_path: str, checkpoint: str,
                    available_now: bool = True, every: str | None = None,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that maps the second feed layout onto bronze and appends it."""
    alt = read_stream(spark, alt_path, ALT_FEED_TRADES, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, feed_folder(bronze_path, "alt"), batch_id)

    writer = alt_feed_to_bronze(alt).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, every).start()
