"""Work that grows no faster than the trades: what is stored, shuffled and kept on the way."""

import os

from tickline.plans.reconcile import refresh_counts
from tickline.plans.refresh import TradeStore
from tickline.plans.silver import build_silver
from tickline.plans.warehouse import TradeWarehouse
from tickline.session import initial_partitions, sized_shuffles
from tickline.sources.feed import decode_frames, feed_rows
from tickline.sources.storage import path_exists

from helpers import bronze, ms, trade


def _plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")


def test_candles_are_built_without_storing_every_trade_first(spark, scratch):
    rows = [trade("a", "2024-01-01 10:00:01", 1, 10, 1), trade("b", "2024-01-02 10:00:01", 1, 10, 0)]
    bronze(spark, rows).write.parquet(f"{scratch}/in/bronze_trades.parquet")
    wh = TradeWarehouse(spark, f"{scratch}/in", root=f"{scratch}/warehouse")
    assert wh.candles().count() == 1
    assert not path_exists(spark, f"{scratch}/warehouse/latest_trades")


def test_shuffles_have_partitions_for_the_size_of_the_input(spark):
    before = initial_partitions(spark)
    with sized_shuffles(spark, 6 << 30):
        assert initial_partitions(spark) == 384
        with sized_shuffles(spark, 1):
            assert initial_partitions(spark) == 384
    assert initial_partitions(spark) == before


def test_refresh_counts_move_each_version_once(spark):
    rows = bronze(spark, [trade("a", "2024-01-01 10:00:01", 1, 10, 1)])
    assert _plan(refresh_counts(rows, rows.union(rows))).count("Exchange hashpartitioning") == 1


def test_only_dates_stored_several_times_are_merged_when_silver_is_read(spark, scratch):
    first = [trade("a", "2024-01-01 10:00:01", 1, 10, 1), trade("b", "2024-01-02 10:00:01", 1, 11, 1), (None, "AAAUSDT", 1.0, 1.0, "Buy", None, 1, False, 5)]
    second = [trade("a", "2024-01-01 11:00:00", 1, 15, 1, ingested=ms("2024-02-01 00:00:00")),
              ("c", "AAAUSDT", 1.0, 1.0, "Buy", None, 1, False, 5)]
    store = TradeStore(spark, os.path.join(scratch, "store"))
    store.merge(bronze(spark, first), 0)
    assert "Exchange" not in _plan(store.latest())
    store.merge(bronze(spark, second), 1)
    want = build_silver(bronze(spark, first + second)).drop("silver_processed_at")
    got = store.silver().drop("silver_processed_at")
    assert got.count() == 3 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_the_feeds_kept_rows_hold_text_only_for_rejects(spark):
    good = '{"T":1,"s":"A","S":"Buy","v":"1","p":"2","i":"x","seq":3}'
    frames = spark.createDataFrame([(1, '{"topic":"publicTrade.A","data":[%s,{"i":"y"}]}' % good)], "frame_id long, payload string")
    rows = feed_rows(decode_frames(frames.selectExpr("frame_id", "timestamp_millis(7) as received_at", "payload")))
    assert "item" not in rows.columns
    assert {(r.trade_id, r.reason, r.content) for r in rows.collect()} == {("x", None, None), ("y", "missing s", '{"i":"y"}')}
