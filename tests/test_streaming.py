"""Streams: watermark deduplication, restarts from a checkpoint, and equality with batch."""

import os

from pyspark.sql import functions as F

from tickline import schemas
from tickline.sources.feed import decode_frames, items_to_bronze
from tickline.streaming.health import arrival_parts, heartbeat, read_heartbeat, start_ingest_health
from tickline.streaming.ingest import ingest_feed

from tickline.sources.storage import read_landed

from helpers import bronze, ms


def _land(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_feed_ingest_restarts_without_loss_or_repeats(spark, data_root, scratch):
    frames = spark.read.schema(schemas.FEED_FRAMES).parquet(os.path.join(data_root, "sf0.01", "feed_frames.parquet"))
    landing = os.path.join(scratch, "frames")
    parts = frames.randomSplit([1.0, 1.0, 1.0], seed=11)
    args = (landing, os.path.join(scratch, "bronze"), os.path.join(scratch, "rejects"), os.path.join(scratch, "ck"))
    _land(parts[0], landing, "f0")
    _land(parts[1], landing, "f1")
    ingest_feed(spark, *args, max_files_per_trigger=1).awaitTermination()
    _land(parts[2], landing, "f2")
    ingest_feed(spark, *args).awaitTermination()
    ingest_feed(spark, *args).awaitTermination()
    got = read_landed(spark, args[1], schemas.BRONZE_TRADES)
    want = items_to_bronze(decode_frames(frames))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    rejects = spark.read.parquet(args[2])
    assert rejects.filter(F.col("reason") == "malformed frame").count() > 0


def test_health_stream_equals_batch(spark, data_root, scratch):
    src = spark.read.schema(schemas.BRONZE_TRADES).parquet(os.path.join(data_root, "sf0.001", "bronze_trades.parquet"))
    landing = os.path.join(scratch, "bronze")
    a, b = src.randomSplit([1.0, 1.0], seed=3)
    _land(a, landing, "a")
    _land(b, landing, "b")
    start_ingest_health(spark, landing, os.path.join(scratch, "parts"), os.path.join(scratch, "ck"),
                        max_files_per_trigger=1).awaitTermination()
    got = read_heartbeat(spark, os.path.join(scratch, "parts"))
    want = heartbeat(arrival_parts(src))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    last = got.orderBy(F.col("window_start").desc()).first()
    assert last["total_rows"] == src.count()


def test_latest_version_stream_equals_batch_dedup(spark, scratch):
    from tickline.operators.trades import dedup_latest, type_trades
    from tickline.streaming.latest import dedup_latest_stream
    from tickline.streaming.sources import read_stream
    landing = os.path.join(scratch, "landing")
    base = ms("2024-01-01 00:00:00")

    def row(tid, minute, price, seq, arrive=None, side="Buy"):
        t = base + minute * 60_000
        return (tid, "S", float(price), 1.0, side, t, seq, False, arrive if arrive is not None else t + 5)

    batches = [
        [row("a", 0, 10, 1), row("a", 0, 10, 1), row("b", 1, 11, 2)],
        [row("a", 2, 12, 1), row("c", 3, 13, 3), row(None, 3, 14, 4)],   # a revised with a later event time
        [row("b", 1, 99, 2, arrive=base + 10 * 60_000)],                  # re-sent b arriving later: loses
        [row("d", 4, 15, 5)],
        [row("flush", 60, 1, 9)],                                          # moves the watermark past all
        [row("flush2", 61, 1, 10)],
    ]
    for batch in batches:
        _land(bronze(spark, batch), landing, None)
    stream = dedup_latest_stream(type_trades(read_stream(spark, landing, schemas.BRONZE_TRADES, 1)))
    q = (stream.writeStream.format("parquet").option("path", os.path.join(scratch, "out"))
         .option("checkpointLocation", os.path.join(scratch, "ck")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.schema(schemas.TYPED_TRADES).parquet(os.path.join(scratch, "out")).filter(
        ~F.coalesce(F.col("trade_id").startswith("flush"), F.lit(False)))
    rows = [r for b in batches[:4] for r in b]
    want = dedup_latest(type_trades(bronze(spark, rows)))
    def key(r):
        return tuple((v is not None, v) for v in r)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)


def test_alt_feed_stream_resumes_without_repeats(spark, data_root, scratch):
    from tickline.sources.feed import alt_feed_to_bronze
    from tickline.streaming.ingest import ingest_alt_feed
    alt = spark.read.schema(schemas.ALT_FEED_TRADES).parquet(os.path.join(data_root, "sf0.01", "alt_feed_trades.parquet"))
    landing = os.path.join(scratch, "alt")
    first, second = alt.randomSplit([1.0, 1.0], seed=2)
    args = (landing, os.path.join(scratch, "bronze"), os.path.join(scratch, "ck"))
    _land(first, landing, None)
    ingest_alt_feed(spark, *args).awaitTermination()
    _land(second, landing, None)
    ingest_alt_feed(spark, *args).awaitTermination()
    ingest_alt_feed(spark, *args).awaitTermination()
    got = read_landed(spark, args[1], schemas.BRONZE_TRADES)
    want = alt_feed_to_bronze(alt)
    assert got.count() == alt.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
