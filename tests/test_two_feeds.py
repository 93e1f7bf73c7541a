"""Two feeds in one bronze table, and a store that finds earlier versions by trade id."""

import re

import pytest

from tickline import schemas
from tickline.plans.refresh import TradeStore
from tickline.plans.silver import build_silver
from tickline.sources.feed import alt_feed_to_bronze, decode_frames, items_to_bronze
from tickline.sources.storage import read_landed
from tickline.streaming.ingest import ingest_alt_feed, ingest_feed

from helpers import bronze, trade


@pytest.mark.parametrize("first", ["frames", "alt"])
def test_feeds_land_in_any_order_and_restart(spark, data_root, scratch, first):
    tables = f"{data_root}/sf0.001"
    frames = spark.read.schema(schemas.FEED_FRAMES).parquet(f"{tables}/feed_frames.parquet")
    alt = spark.read.schema(schemas.ALT_FEED_TRADES).parquet(f"{tables}/alt_feed_trades.parquet")
    run = {"frames": lambda: ingest_feed(spark, f"{scratch}/in/frames", f"{scratch}/bronze", f"{scratch}/rejects", f"{scratch}/_frames"),
           "alt": lambda: ingest_alt_feed(spark, f"{scratch}/in/alt", f"{scratch}/bronze", f"{scratch}/_alt")}
    order = [first, *(set(run) - {first})]
    parts = {"frames": frames.randomSplit([1.0, 1.0], seed=4), "alt": alt.randomSplit([1.0, 1.0], seed=4)}
    store = TradeStore(spark, f"{scratch}/store")
    for step in range(2):
        for feed in order:
            parts[feed][step].write.mode("append").parquet(f"{scratch}/in/{feed}")
            run[feed]().awaitTermination()
        store.refresh(f"{scratch}/bronze")
    run[first]().awaitTermination()
    landed = items_to_bronze(decode_frames(frames)).union(alt_feed_to_bronze(alt))
    assert read_landed(spark, f"{scratch}/bronze", schemas.BRONZE_TRADES).count() == landed.count()
    got, want = (df.drop("silver_processed_at") for df in (store.silver(), build_silver(landed)))
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_the_frames_of_one_row_group_are_spread_over_tasks(spark, scratch):
    # made-up frames, each with one trade and half a million characters that no column takes
    item = '{"T":1740960116008,"s":"AAAUSDT","S":"Buy","v":"1","p":"2","i":"t%d","seq":1,"pad":"%s"}'
    frames = spark.range(40).selectExpr("id as frame_id", "timestamp'2025-03-03 00:00:00' as received_at",
                                        f"format_string('{{\"topic\":\"publicTrade.AAAUSDT\",\"data\":[{item}]}}', id, repeat('x', 500000)) as payload")
    frames.coalesce(1).write.parquet(f"{scratch}/in")
    ingest_feed(spark, f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/rejects", f"{scratch}/_frames").awaitTermination()
    landed = read_landed(spark, f"{scratch}/bronze", schemas.BRONZE_TRADES)
    assert sorted(r.trade_id for r in landed.collect()) == sorted(f"t{i}" for i in range(40))
    assert len(landed.inputFiles()) > 1


def test_a_refresh_reads_only_the_index_parts_and_dates_it_needs(spark, scratch):
    store = TradeStore(spark, scratch, buckets=8)
    store.merge(bronze(spark, [trade(f"t{i}", f"2024-01-{i % 9 + 1:02} 10:00:00", i, 10, 1) for i in range(200)]), 0)
    ids = spark.createDataFrame([("t0",), ("unknown",)], "trade_id string")
    found = store.stored_versions(ids, 1)
    assert [r.trade_id for r in found.collect()] == ["t0"]
    assert re.search(r"PartitionFilters: \[[^\]]*date#\d+ = 2024-01-01", plan_of(found))
    index = store.trade_dates(ids, 1)
    wanted = {r[0] for r in ids.selectExpr("pmod(hash(trade_id), 8)").collect()}
    assert re.search(r"PartitionFilters: \[[^\]]*bucket#\d+ (IN \(%s\)|= %s)" % ((",".join(map(str, sorted(wanted))),) * 2), plan_of(index))


def plan_of(df):
    return df._jdf.queryExecution().sparkPlan().toString()
