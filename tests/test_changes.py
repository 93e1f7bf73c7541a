"""Change-feed application against a plain-Python reading of the same rules."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tickline import catalog, schemas
from tickline.operators.changes import latest_state, version_history

ATTRS = ["status", "tick_size", "lot_size", "min_notional", "base_coin", "quote_coin"]


def _key(v):
    return (v is not None, v)


def _row_key(row):
    return tuple(_key(v) for v in row)


def brute_force(rows):
    """rows: dicts of instrument_changes. Returns (latest, history) as Python structures."""
    resolved = {}
    for r in {tuple(sorted(r.items())) for r in rows}:
        r = dict(r)
        k = (r["symbol"], r["changed_at"])
        rank = (r["landed_at"], *[_key(r[a]) for a in ATTRS], r["op"] != "DELETE")
        if k not in resolved or rank > resolved[k][0]:
            resolved[k] = (rank, r)
    by_symbol = {}
    for (sym, _), (_, r) in resolved.items():
        by_symbol.setdefault(sym, []).append(r)
    latest, history = {}, []
    for sym, changes in by_symbol.items():
        changes.sort(key=lambda r: r["changed_at"])
        last = changes[-1]
        if last["op"] != "DELETE":
            latest[sym] = tuple(last[a] for a in ATTRS) + (last["changed_at"],)
        open_v = None
        for r in changes:
            if r["op"] == "DELETE":
                if open_v is not None:
                    open_v["valid_to"] = r["changed_at"]
                    history.append(open_v)
                    open_v = None
                continue
            if open_v is not None and (open_v["status"], open_v["tick_size"]) == (r["status"], r["tick_size"]):
                open_v.update({a: r[a] for a in ATTRS})
                continue
            if open_v is not None:
                open_v["valid_to"] = r["changed_at"]
                history.append(open_v)
            open_v = {**{a: r[a] for a in ATTRS}, "symbol": sym, "valid_from": r["changed_at"], "valid_to": None}
        if open_v is not None:
            history.append(open_v)
    hist = sorted(((h["symbol"], *[h[a] for a in ATTRS], h["valid_from"], h["valid_to"]) for h in history),
                  key=_row_key)
    return latest, hist


def _changes(spark, rows):
    return spark.createDataFrame(rows, schemas.INSTRUMENT_CHANGES)


def _spark_results(ch):
    is_del = F.col("op") == "DELETE"
    latest = {r["symbol"]: tuple(r[a] for a in ATTRS) + (r["changed_at"],)
              for r in latest_state(ch, ["symbol"], "changed_at", "landed_at", is_del, ATTRS).collect()}
    hist = sorted((tuple(r) for r in version_history(ch, ["symbol"], "changed_at", "landed_at", is_del, ATTRS,
                                                    ["status", "tick_size"]).collect()), key=_row_key)
    return latest, hist


def d(day):
    return datetime(2024, 1, day)


def test_hand_made_history(spark):
    rows = [
        ("X", d(3), "UPSERT", "Trading", 0.1, 1.0, 5.0, "X", "USDT", d(20)),
        ("X", d(1), "UPSERT", "PreLaunch", 0.1, 1.0, None, "X", "USDT", d(1)),
        ("X", d(2), "UPSERT", "PreLaunch", 0.1, 2.0, 5.0, "X", "USDT", d(2)),
        ("X", d(2), "UPSERT", "PreLaunch", 0.1, 2.0, 5.0, "X", "USDT", d(2)),
        ("X", d(4), "DELETE", None, None, None, None, None, None, d(4)),
        ("X", d(5), "UPSERT", "Trading", 0.01, 1.0, 5.0, "X", "USDT", d(5)),
        ("Y", d(1), "UPSERT", "Trading", 1.0, 1.0, 1.0, "Y", "USDT", d(1)),
        ("Y", d(2), "UPSERT", "Trading", 1.0, 1.0, 1.0, "Y", "USDT", d(2)),
        ("Y", d(2), "DELETE", None, None, None, None, None, None, d(3)),
    ]
    latest, hist = _spark_results(_changes(spark, rows))
    assert set(latest) == {"X"} and latest["X"][0] == "Trading" and latest["X"][1] == 0.01
    assert [(h[0], h[1], h[2], h[3], h[7], h[8]) for h in hist] == [
        ("X", "PreLaunch", 0.1, 2.0, d(1), d(3)),
        ("X", "Trading", 0.01, 1.0, d(5), None),
        ("X", "Trading", 0.1, 1.0, d(3), d(4)),
        ("Y", "Trading", 1.0, 1.0, d(1), d(2)),
    ]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_brute_force_on_landed_changes(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    ch = spark.read.schema(schemas.INSTRUMENT_CHANGES).parquet(os.path.join(tables, "instrument_changes.parquet"))
    want_latest, want_hist = brute_force([r.asDict() for r in ch.collect()])
    got_latest, got_hist = _spark_results(ch)
    assert got_latest == want_latest
    assert got_hist == want_hist
    assert catalog.instrument_history(spark, tables).count() == len(want_hist)


def test_store_merge_is_idempotent_and_incremental(spark, data_root, tmp_path):
    from tickline.plans.instruments import InstrumentStore, instrument_history, instrument_latest
    tables = os.path.join(data_root, "odd")
    ch = spark.read.schema(schemas.INSTRUMENT_CHANGES).parquet(os.path.join(tables, "instrument_changes.parquet"))
    first, second = ch.randomSplit([1.0, 1.0], seed=5)
    store = InstrumentStore(spark, str(tmp_path / "instruments"), buckets=8)
    store.apply(first)
    store.apply(second)
    store.apply(second)
    got_latest = sorted(map(tuple, store.latest().collect()), key=_row_key)
    want_latest = sorted(map(tuple, instrument_latest(ch).select(*store.latest().columns).collect()), key=_row_key)
    assert got_latest == want_latest
    got_hist = sorted(map(tuple, store.history().collect()), key=_row_key)
    want_hist = sorted(map(tuple, instrument_history(ch).select(*store.history().columns).collect()), key=_row_key)
    assert got_hist == want_hist


def test_store_empties_a_bucket_whose_symbols_were_all_deleted(spark, tmp_path):
    from tickline.plans.instruments import InstrumentStore
    store = InstrumentStore(spark, str(tmp_path / "instruments"), buckets=1)
    store.apply(_changes(spark, [("X", d(1), "UPSERT", "Trading", 0.1, 1.0, 1.0, "X", "USDT", d(1))]))
    assert store.latest().count() == 1
    store.apply(_changes(spark, [("X", d(2), "DELETE", None, None, None, None, None, None, d(2))]))
    assert store.latest().count() == 0 and store.history().count() == 1


def test_an_upsert_beats_a_delete_that_is_equal_otherwise(spark):
    at = datetime(2025, 1, 1)
    rows = [("A", at, op, None, None, None, None, None, None, at) for op in ("UPSERT", "DELETE")]
    for order in (rows, rows[::-1]):
        changes = spark.createDataFrame(order, schemas.INSTRUMENT_CHANGES).coalesce(1)
        is_delete = F.col("op") == "DELETE"
        assert latest_state(changes, ["symbol"], "changed_at", "landed_at", is_delete, ATTRS).count() == 1
        assert version_history(changes, ["symbol"], "changed_at", "landed_at", is_delete, ATTRS, ["status"]).count() == 1
