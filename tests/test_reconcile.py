"""Streaming candles against batch candles, and the counts of a refresh, on hand-made trades."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from tickline.operators.candles import build_candles
from tickline.operators.running import running_maximum
from tickline.operators.trades import type_trades
from tickline.plans.reconcile import compare_stream_candles, first_arrivals, refresh_counts, unsettled_trades
from tickline.plans.silver import validate

from helpers import bronze, ms, trade


def test_running_maximum_equals_a_plain_one(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(5000), rng.randrange(10 ** 6)) for _ in range(3000)]
    got = running_maximum(spark.createDataFrame(rows, "at long, value long"), "at", "value", "top", block=100)
    peaks = {}
    for at, value in rows:
        peaks[at] = max(value, peaks.get(at, 0))
    order = sorted(peaks)
    assert sorted(map(tuple, got.collect())) == list(zip(order, accumulate((peaks[at] for at in order), max)))


def test_unsettled_trades_are_late_or_far_apart(spark):
    at = lambda minute: ms("2024-01-01 10:00:00") + minute * 60_000
    rows = [trade("on time", at(0), 1, 1, 1), trade("ahead", at(20), 2, 1, 1), trade("late", at(10), 3, 1, 1, ingested=at(21)),
            trade("just in time", at(15), 4, 1, 1, ingested=at(21)), trade("before", at(10), 5, 1, 1), trade(None, at(30), 6, 1, 1),
            trade("moved", at(31), 7, 1, 1), trade("moved", at(37), 7, 1, 1), trade("after a trade without id", at(24), 8, 1, 1, ingested=at(31))]
    got = unsettled_trades(type_trades(bronze(spark, rows)), 300_000)
    assert {r.trade_id for r in got.collect()} == {"late", "moved", "after a trade without id"}


def test_candles_are_compared_in_every_column(spark):
    rows = [trade("a", "2024-01-01 10:00:01", 1, 10, 1), trade("a", "2024-01-01 10:00:02", 1, 99, 1, lag=9000),
            trade("b", "2024-01-01 10:01:01", 2, 11, 2), trade("c", "2024-01-01 10:02:01", 3, 0, 2), trade("d", "2024-01-01 10:03:01", 3, 5, 2),
            trade("n", "2024-01-01 10:00:05", 1, 10, 1, symbol=None), trade("end", "2024-01-01 10:09:00", 4, 1, 1)]
    landed = bronze(spark, rows)
    streamed = build_candles(validate(first_arrivals(type_trades(landed)))).where("minute(window_start) <> 3").withColumn(
        "close_price", F.when(F.minute("window_start") == 1, F.lit(12.0)).otherwise(F.col("close_price")))
    got = {(r.window_start.minute, r.symbol): (r.batch_trades, r.stream_trades, r.matches) for r in compare_stream_candles(landed, streamed).collect()}
    assert got == {(0, "AAAUSDT"): (1, 1, True), (0, None): (1, 1, True), (1, "AAAUSDT"): (1, 1, False), (2, "AAAUSDT"): (0, 0, True),
                   (3, "AAAUSDT"): (1, 0, False)}


def test_refresh_counts_compare_values_with_null_and_nan(spark):
    nan = float("nan")
    first = [trade("a", "2024-01-01 10:00:01", 1, 10, 1), trade("b", "2024-01-01 10:00:01", 1, nan, 1), trade(None, "2024-01-01 10:00:01", 1, 1, 1)]
    more = [first[1], first[2], trade("a", "2024-01-01 10:00:02", 1, 0, nan), trade("c", "2024-01-01 10:00:01", 1, 1, 1, lag=-5),
            trade("d", "2024-01-01 10:00:01", 1, 1, 1, side=None)]
    early, late = bronze(spark, first), bronze(spark, more)
    assert tuple(refresh_counts(early.limit(0), early).first()) == (3, 1, 0, 0, 1, 2, 0)
    assert tuple(refresh_counts(early, early.union(late)).first()) == (3, 1, 1, 1, 0, 2, 1)
    assert tuple(refresh_counts(early, early.union(early)).first()) == (0,) * 7


def test_first_arrivals_shuffle_no_derived_columns(spark):
    first = first_arrivals(type_trades(bronze(spark, [trade("a", "2024-01-01 10:00:01", 1, 10, 1)])))
    plan = spark._jvm.PythonSQLUtils.explainString(first._jdf.queryExecution(), "simple")
    moved = plan[plan.index("Exchange hashpartitioning"):]
    assert "notional_usd" not in moved and "trade_ts" not in moved
