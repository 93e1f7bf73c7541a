"""Decoding of feed frames: what becomes a trade, what is skipped and what is rejected."""

from datetime import datetime, timezone

from tickline import schemas
from tickline.sources.feed import alt_feed_to_bronze, decode_frames, items_to_bronze, rejects

RECEIVED = datetime(2025, 3, 3, 12, 0, 0, tzinfo=timezone.utc)

# Frames made up for the test, in the feed's layout.
FRAMES = [
    (1, '{"topic":"publicTrade.AUSDT","data":[{"i":"x1","s":"AUSDT","p":"10.5","v":"2","S":"Buy","T":1741003200000,"seq":7,"BT":true}]}'),
    (2, '{"success":true,"ret_msg":"pong","op":"ping"}'),
    (3, '{"topic":"orderbook.50.AUSDT","data":{"b":[],"a":[]}}'),
    (4, '{"topic":"publicTrade.AUSDT","data":[]}'),
    (5, '{"topic":"publicTrade.AUSDT"}'),
    (6, '{"topic":"publicTrade.AUSDT","data":[{"i":"x2","s":"AUSDT","p":"1'),
    (7, '{"topic":"publicTrade.AUSDT","data":[{"i":null,"s":"AUSDT","p":"NaN","v":"1","S":"sell","T":"1741003200001","seq":"8"},'
        '{"i":"x4","s":"AUSDT","p":"n/a","v":"1","S":"Buy","T":1741003200002,"seq":9},'
        '{"i":"x5","s":"AUSDT","v":"1","S":"Buy","T":1741003200003,"seq":10},'
        '{"i":"x6","s":"AUSDT","p":"","v":"1","S":"Buy","T":1741003200004,"seq":11},'
        '{"i":"x7","s":"AUSDT","p":"3","v":"0","S":"Unknown","T":1741003200005,"seq":12,"L":"PlusTick"}]}'),
]


def _frames(spark, rows):
    return spark.createDataFrame([(fid, RECEIVED, p) for fid, p in rows], schemas.FEED_FRAMES)


def test_trade_rows(spark):
    decoded = decode_frames(_frames(spark, FRAMES))
    got = sorted((r["trade_id"] or "", r["price"], r["quantity"], r["taker_side"], r["trade_time"],
                  r["cross_sequence"], r["is_block_trade"], r["ingested_at"])
                 for r in items_to_bronze(decoded).collect())
    ing = int(RECEIVED.timestamp() * 1000)
    assert len(got) == 3
    assert got[0][0] == "" and got[0][1] != got[0][1]  # NULL id kept, 'NaN' price is a number
    assert got[0][3:7] == ("sell", 1741003200001, 8, False)
    assert got[1] == ("x1", 10.5, 2.0, "Buy", 1741003200000, 7, True, ing)
    assert got[2][:4] == ("x7", 3.0, 0.0, "Unknown")


def test_rejects(spark):
    decoded = decode_frames(_frames(spark, FRAMES))
    got = sorted((r["frame_id"], r["reason"]) for r in rejects(decoded).collect())
    assert got == [(6, "malformed frame"), (7, "missing p"), (7, "p is not a number"), (7, "p is not a number")]


def test_repeated_frame_gives_rows_twice(spark):
    decoded = decode_frames(_frames(spark, [FRAMES[0], (9, FRAMES[0][1])]))
    assert items_to_bronze(decoded).count() == 2


def test_alt_feed_mapping(spark):
    from decimal import Decimal
    rows = [(11, "BUSDT", Decimal("1.50000000"), Decimal("2.00000000"), 1, 2, 1741003200000, True, 1741003200100),
            (12, "BUSDT", None, Decimal("0E-8"), 3, 4, 1741003200001, False, 1741003200101),
            (13, "BUSDT", Decimal("1.25"), Decimal("1"), 5, 6, 1741003200002, None, 1741003200102)]
    df = spark.createDataFrame(rows, schemas.ALT_FEED_TRADES)
    got = [tuple(r) for r in alt_feed_to_bronze(df).orderBy("cross_sequence").collect()]
    assert got[0] == ("11", "BUSDT", 1.5, 2.0, "SELL", 1741003200000, 11, False, 1741003200100)
    assert got[1][2] is None and got[1][4] == "BUY"
    assert got[2][4] is None


def test_rejects_table_counts_match_the_reference(spark, data_root):
    import os
    from tickline import catalog
    from oracle import duck
    tables = os.path.join(data_root, "sf0.01")
    got = {r["reason"]: r["count"] for r in catalog.ingest_rejects(spark, tables).groupBy("reason").count().collect()}
    con = duck(tables)
    malformed = con.execute("SELECT count(*) FROM feed_frames WHERE NOT json_valid(payload) "
                            "OR json_type(payload) <> 'OBJECT'").fetchone()[0]
    items = con.execute("""
        SELECT count(*) FROM (
            SELECT unnest(from_json(json_extract(payload, '$.data'), '["JSON"]')) AS e FROM feed_frames
            WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
              AND starts_with(json_extract_string(payload, '$.topic'), 'publicTrade.')
              AND json_type(payload, '$.data') = 'ARRAY') x""").fetchone()[0]
    good = catalog.ingest_feed(spark, tables).count()
    assert got.get("malformed frame", 0) == malformed
    assert sum(v for k, v in got.items() if k != "malformed frame") == items - good


def test_a_bad_element_leaves_the_good_trades_of_its_frame(spark):
    """The elements between the trades are made up."""
    good = FRAMES[0][1].removeprefix('{"topic":"publicTrade.AUSDT","data":[').removesuffix("]}")
    frame = '{"topic":"publicTrade.AUSDT","data":[%s,5,"text",null,[1],%s]}' % (good, good.replace("x1", "x9"))
    decoded = decode_frames(_frames(spark, [(1, frame)]))
    assert sorted(r["trade_id"] for r in items_to_bronze(decoded).collect()) == ["x1", "x9"]
    assert [r["reason"] for r in rejects(decoded).collect()] == ["item is not an object"] * 4
    plan = decoded._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan
