"""Incremental refresh equals a full rebuild, including late revisions across dates."""

import os

import pytest

from tickline import catalog
from tickline.operators.candles import build_candles
from tickline.plans import refresh
from tickline.plans.refresh import TradeStore
from tickline.plans.silver import build_silver, doubtful_trades

from helpers import bronze, ms, trade

LATE = ms("2024-02-01 00:00:00")


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is not None, v) for v in row))


def test_increment_equals_full_rebuild(spark, scratch):
    first = [
        trade("a", "2024-01-01 10:00:01", 1, 10, 1),
        trade("b", "2024-01-01 10:00:02", 2, 11, 1, side="Sell"),
        trade("c", "2024-01-02 09:00:00", 3, 12, 2),
        trade("d", "2024-01-03 09:00:00", 4, 13, 2),
    ]
    second = [
        trade("a", "2024-01-02 11:00:00", 1, 15, 1, ingested=LATE),        # revision moves a to another day
        trade("d", "2024-01-03 09:30:00", 4, 0, 2, ingested=LATE),         # invalid revision removes d
        trade("b", "2024-01-01 10:00:00", 2, 99, 1, ingested=LATE),        # older version: ignored
        trade("e", "2024-01-01 10:00:30", 5, 9, 3, ingested=LATE),         # late trade for an old minute
    ]
    root = os.path.join(scratch, "store")
    store = TradeStore(spark, root)
    store.merge(bronze(spark, first), 0)
    touched = store.merge(bronze(spark, second), 1)
    assert [d.isoformat() for d in touched] == ["2024-01-01", "2024-01-02", "2024-01-03"]
    full = bronze(spark, first + second)
    assert _sorted(store.silver().drop("silver_processed_at")) == _sorted(build_silver(full).drop("silver_processed_at"))
    assert _sorted(store.candles().drop("date")) == _sorted(build_candles(build_silver(full)))
    assert store.candles().filter("date = DATE'2024-01-03'").count() == 0
    assert store.merge(bronze(spark, second), 2) == []
    assert _sorted(store.candles().drop("date")) == _sorted(build_candles(build_silver(full)))
    metrics = {r["batch_id"]: r for r in store.metrics().collect()}
    assert metrics[1]["violations_valid_price"] == 1 and metrics[2]["changed_rows"] == 0


def test_strict_refresh_aborts_and_leaves_the_store_unchanged(spark, scratch):
    from pyspark.errors import PySparkException
    root = os.path.join(scratch, "strict")
    store = TradeStore(spark, root, strict=True)
    good = [trade("a", "2024-01-01 10:00:01", 1, 10, 1), trade("b", "2024-01-01 10:00:02", 2, 11, 1)]
    store.merge(bronze(spark, good), 0)
    before = _sorted(store.latest())
    bad = [trade("a", "2024-01-01 10:00:09", 1, 10, 0)]   # a later revision with quantity 0
    with pytest.raises(PySparkException, match="valid_quantity"):
        store.merge(bronze(spark, bad), 1)
    assert _sorted(store.latest()) == before


def test_a_strict_first_refresh_aborts_before_it_moves_all_trades(spark, scratch, monkeypatch):
    from pyspark.errors import PySparkException
    stored = []
    monkeypatch.setattr(TradeStore, "apply_changes", lambda self, changes, batch_id: stored.append(changes.count()))
    corrected = [trade("a", "2024-01-01 10:00:01", 1, 10, 0), trade("a", "2024-01-01 10:00:09", 1, 10, 1), trade("b", "2024-01-01 10:00:02", 2, 11, 1)]
    bad = [trade("c", "2024-01-01 10:00:01", 3, 10, 1), trade("c", "2024-01-01 10:00:09", 3, 10, 0)]
    store = TradeStore(spark, os.path.join(scratch, "strict"), strict=True)
    with pytest.raises(PySparkException, match="valid_quantity"):
        store.merge(bronze(spark, corrected + bad), 0)
    with pytest.raises(PySparkException, match="not_null_trade_id"):
        store.merge(bronze(spark, [*corrected, trade(None, "2024-01-01 10:00:01", 4, 10, 1)]), 0)
    assert stored == []
    store.merge(bronze(spark, corrected), 0)
    assert stored == [2]


def test_only_trades_with_a_violating_version_are_in_doubt(spark):
    rows = [trade("a", "2024-01-01 10:00:01", 1, 10, 0), trade("a", "2024-01-01 10:00:09", 1, 10, 1), trade("b", "2024-01-01 10:00:02", 2, 11, 1),
            trade("b", "2024-01-01 10:00:02", 2, 11, 1), trade("c", "2024-01-01 10:00:02", 3, float("nan"), 1), trade(None, "2024-01-01 10:00:02", 4, 11, 1)]
    with doubtful_trades(bronze(spark, rows)) as (sound, doubtful):
        assert [r.trade_id for r in sound.collect()] == ["b", "b"]
        assert sorted(str(r.trade_id) for r in doubtful.collect()) == ["None", "a", "a", "c"]


def test_state_lookup_refresh_equals_full_rebuild(spark, scratch):
    first = [
        trade("a", "2024-01-01 10:00:01", 1, 10, 1),
        trade("b", "2024-01-01 10:00:02", 2, 11, 1, side="Sell"),
        trade("d", "2024-01-03 09:00:00", 4, 13, 2),
        trade(None, "2024-01-03 09:00:01", 6, 13, 2),
    ]
    second = [
        trade("a", "2024-01-02 11:00:00", 1, 15, 1, ingested=LATE),
        trade("d", "2024-01-03 09:30:00", 4, 0, 2, ingested=LATE),
        trade("b", "2024-01-01 10:00:00", 2, 99, 1, ingested=LATE),
        trade("e", "2024-01-01 10:00:30", 5, 9, 3, ingested=LATE),
        trade("e", "2024-01-01 10:00:30", 5, 9, 3, ingested=LATE),
    ]
    landing = os.path.join(scratch, "landing")
    store = TradeStore(spark, os.path.join(scratch, "store"), lookup="state")
    bronze(spark, first).coalesce(1).write.mode("append").parquet(landing)
    store.refresh(landing)
    bronze(spark, second).coalesce(1).write.mode("append").parquet(landing)
    store.refresh(landing)
    bronze(spark, second).coalesce(1).write.mode("append").parquet(landing)
    store.refresh(landing)
    full = bronze(spark, first + second)
    assert _sorted(store.silver().drop("silver_processed_at")) == _sorted(build_silver(full).drop("silver_processed_at"))
    assert _sorted(store.candles().drop("date")) == _sorted(build_candles(build_silver(full)))
    changed = {r["batch_id"]: r["changed_rows"] for r in store.metrics().collect()}
    assert changed[0] == 4 and changed[1] == 3 and changed.get(2, 0) == 0


@pytest.mark.parametrize("broken", ["_write_candles", "_record_metrics", "build_candles"])
def test_a_refresh_that_dies_halfway_is_made_good_by_the_next(spark, scratch, monkeypatch, broken):
    first = [trade("a", "2024-01-01 10:00:01", 1, 10, 1), trade("b", "2024-01-02 10:00:02", 2, 11, 1)]
    second = [trade("a", "2024-01-03 11:00:00", 1, 15, 1, ingested=LATE), trade("c", "2024-01-02 10:00:30", 3, 9, 0)]
    store = TradeStore(spark, os.path.join(scratch, "store"))
    store.merge(bronze(spark, first), 0)

    def die(*args, **kwargs):
        raise RuntimeError("killed")

    with monkeypatch.context() as patch:
        patch.setattr(refresh if broken == "build_candles" else TradeStore, broken, die)
        with pytest.raises(RuntimeError, match="killed"):
            store.merge(bronze(spark, second), 1)
    store.merge(bronze(spark, second), 1)
    full = build_silver(bronze(spark, first + second))
    assert _sorted(store.silver().drop("silver_processed_at")) == _sorted(full.drop("silver_processed_at"))
    assert _sorted(store.candles().drop("date")) == _sorted(build_candles(full))
    counts = {r["batch_id"]: (r["changed_rows"], r["violations_valid_quantity"]) for r in store.metrics().collect()}
    assert counts == {0: (2, 0), 1: (2, 1)}
    assert store.merge(bronze(spark, second), 2) == []


def test_a_later_cycle_leaves_only_its_own_forecast(spark, data_root, tmp_path):
    tables, root = f"{data_root}/sf0.001", str(tmp_path / "cycle")
    catalog.refresh_cycle(spark, tables, as_of="2025-03-30 00:00:00", root=root).count()
    kept = catalog.refresh_cycle(spark, tables, as_of="2025-03-31 00:00:00", root=root)
    alone = catalog.refresh_cycle(spark, tables, as_of="2025-03-31 00:00:00")
    assert kept.count() == alone.count() > 0
