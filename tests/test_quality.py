"""Silver rules: deduplication order, drop, warn and fail actions, and the report."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Observation

from tickline.plans.silver import build_silver, quality_report, strict_silver

from helpers import bronze, trade


def test_latest_version_wins_and_invalid_latest_removes_trade(spark):
    rows = [
        trade("a", "2024-01-01 00:00:01", 1, 10, 1),
        trade("a", "2024-01-01 00:00:05", 1, 0, 1),          # later revision with price 0
        trade("b", "2024-01-01 00:00:05", 2, 11, 1),
        trade("b", "2024-01-01 00:00:01", 2, 0, 1),          # older invalid version
        trade("c", "2024-01-01 00:00:09", 3, 12, 1, lag=10),
        trade("c", "2024-01-01 00:00:09", 3, 13, 1, lag=5),  # same time, earlier arrival wins
    ]
    got = {r["trade_id"]: r["price"] for r in build_silver(bronze(spark, rows)).collect()}
    assert got == {"b": 11.0, "c": 13.0}


def test_null_nan_and_bad_sides_are_dropped(spark):
    rows = [
        trade("p", "2024-01-01 00:00:01", 1, float("nan"), 1),
        trade("q", "2024-01-01 00:00:02", 2, None, 1),
        trade("r", "2024-01-01 00:00:03", 3, 5, float("nan")),
        trade("s", "2024-01-01 00:00:04", 4, 5, 1, side=" Sell"),
        trade("t", "2024-01-01 00:00:05", 5, 5, 1, side=None),
        trade(None, "2024-01-01 00:00:06", 6, 5, 1),
        trade("u", "2024-01-01 00:00:07", 7, 5, 1, side="sell"),
    ]
    got = [r["trade_id"] for r in build_silver(bronze(spark, rows)).collect()]
    assert got == ["u"]


def test_warn_rule_keeps_and_counts_clock_skew(spark):
    rows = [trade("a", "2024-01-01 00:00:01", 1, 10, 1, lag=-15), trade("b", "2024-01-01 00:00:02", 2, 0, 1)]
    obs = Observation("silver")
    out = build_silver(bronze(spark, rows), observation=obs)
    assert [r["trade_id"] for r in out.collect()] == ["a"]
    metrics = obs.get
    assert metrics["rows"] == 2
    assert metrics["violations_event_before_or_eq_ingested"] == 1
    assert metrics["violations_valid_price"] == 1


def test_fail_mode_names_the_rule(spark):
    rows = [trade("a", "2024-01-01 00:00:01", 1, 10, 1), trade("b", "2024-01-01 00:00:02", 2, 10, 0)]
    with pytest.raises(PySparkException, match="valid_quantity"):
        strict_silver(bronze(spark, rows)).collect()
    clean = [trade("a", "2024-01-01 00:00:01", 1, 10, 1)]
    assert strict_silver(bronze(spark, clean)).count() == 1


def test_report_counts_each_deduplicated_row_once(spark):
    rows = [
        trade(None, "2024-01-01 00:00:01", 1, 10, 1),
        trade(None, "2024-01-01 00:00:02", 2, 10, 1),
        trade("a", "2024-01-01 00:00:03", 3, -1, 1),
        trade("b", "2024-01-01 00:00:04", 4, 10, 1, side="Unknown", lag=-1),
    ]
    report = {r["rule"]: (r["action"], r["passed"], r["failed"]) for r in quality_report(bronze(spark, rows)).collect()}
    assert report == {
        "valid_price": ("drop", 2, 1),
        "valid_quantity": ("drop", 3, 0),
        "valid_side": ("drop", 2, 1),
        "not_null_trade_id": ("drop", 2, 1),
        "event_before_or_eq_ingested": ("warn", 2, 1),
    }


def test_deduplication_is_idempotent(spark):
    from tickline.operators.trades import dedup_latest, type_trades
    rows = [trade("a", "2024-01-01 00:00:01", 1, 10, 1), trade("a", "2024-01-01 00:00:01", 1, 10, 1, lag=50),
            trade(None, "2024-01-01 00:00:02", 2, 11, 1), trade(None, "2024-01-01 00:00:03", 3, 12, 1),
            trade("b", "2024-01-01 00:00:04", 4, 13, 1, symbol=None),
            trade("b", "2024-01-01 00:00:04", 4, 13, 1)]
    once = dedup_latest(type_trades(bronze(spark, rows)))
    twice = dedup_latest(once)
    assert once.count() == 3
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.filter("trade_id = 'b'").first()["symbol"] == "AAAUSDT"
