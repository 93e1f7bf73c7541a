"""Jobs that follow revised trades: the change feed, restated candles and alerts. All trades are made up."""

from datetime import datetime

import pytest

from tickline.plans.alerts import raise_alerts, read_alerts
from tickline.plans.correlations import return_correlations
from tickline.plans.refresh import TradeStore
from tickline.plans.restatements import candle_restatements
from tickline.schemas import CANDLES, PRICE_FORECASTS

from helpers import bronze, ms, trade


def at(minute, second=0):
    return ms(f"2024-01-01 10:{minute:02}:{second:02}")


# in order of arrival
ARRIVALS = [
    trade("a", at(0, 1), 1, 10, 1, ingested=at(0, 2)),
    trade("b", at(0, 3), 2, 10, 0, ingested=at(0, 4)),       # invalid from the start
    trade("a", at(0, 1), 1, 10, 1, ingested=at(0, 5)),       # sent again
    trade("a", at(0, 2), 1, 11, 1, ingested=at(6)),          # two revisions that arrive together: the first is never in force
    trade("a", at(0, 3), 1, 12, 1, ingested=at(6)),
    trade("a", at(0, 2), 1, 99, 1, ingested=at(7)),        # an older version
    trade("a", at(0, 4), 1, 0, 1, ingested=at(8)),           # removes the trade
    trade("b", at(0, 5), 2, 10, 3, ingested=at(8)),
    trade("a", at(1, 4), 1, 13, 1, ingested=at(9)),          # back again, a minute later
    trade(None, at(1, 5), 3, 13, 1, ingested=at(9)),
]
CHANGES = [("a", 0, "insert", 10), ("a", 6, "update", 12), ("a", 8, "delete", 12), ("a", 9, "insert", 13), ("b", 8, "insert", 10)]


@pytest.mark.parametrize("cuts", [[], [4, 7], [2, 5, 8]])
def test_the_change_feed_does_not_depend_on_the_batches(spark, scratch, cuts):
    store = TradeStore(spark, f"{scratch}/store", change_feed=True)
    for start, end in zip([0, *cuts], [*cuts, None]):
        bronze(spark, ARRIVALS[start:end]).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        store.refresh(f"{scratch}/landing")
    store.refresh(f"{scratch}/landing")
    got = sorted((r.trade_id, r.changed_at.minute, r.change, r.price) for r in store.silver_changes().collect())
    assert got == CHANGES


def test_a_refresh_that_dies_loses_and_repeats_no_change(spark, scratch, monkeypatch):
    store = TradeStore(spark, f"{scratch}/store", change_feed=True)
    store.merge(bronze(spark, ARRIVALS[:4]), 0)

    def die(*args):
        raise RuntimeError("killed")

    with monkeypatch.context() as patch:
        patch.setattr(TradeStore, "apply_changes", die)
        with pytest.raises(RuntimeError, match="killed"):
            store.merge(bronze(spark, ARRIVALS[4:]), 1)
    store.merge(bronze(spark, ARRIVALS[4:]), 1)
    assert sorted((r.trade_id, r.changed_at.minute, r.change, r.price) for r in store.silver_changes().collect()) == CHANGES


def test_restated_candles(spark):
    rows = [
        *ARRIVALS,
        trade("c", at(20), 4, 5, 1, ingested=at(20, 1)), trade("c", at(20), 4, 5, 1, ingested=at(40)),   # sent again: no restatement
        trade("d", at(20, 1), 5, 6, 1, symbol=None, ingested=at(24, 59)),                                # just in time
        trade("e", at(20, 2), 6, 7, 1, symbol=None, ingested=at(25)),                                    # just too late
    ]
    got = {(r.symbol, r.window_start.minute): tuple(r)[2:] for r in candle_restatements(bronze(spark, rows)).collect()}
    assert got == {
        ("AAAUSDT", 0): ("changed", 10, 10, 1, 3, 1, 1), ("AAAUSDT", 1): ("added", None, 13, None, 1, None, 1),
        (None, 20): ("changed", 6, 7, 1, 2, 1, 2),
    }
    assert candle_restatements(bronze(spark, [])).count() == 0


def test_correlations_of_carried_prices(spark):
    def candle(symbol, hour, price):
        start = datetime(2024, 1, 1, hour, 30)
        return (start, start, symbol, *[float(price)] * 5, 1.0, 1.0, 1, 1.0, 0.0, 1.0, 0)

    rows = [candle("A", 0, 10), candle("A", 1, 20), candle("A", 3, 10), candle("B", 0, 1), candle("B", 1, 2), candle("B", 3, 1),
            candle("C", 0, 5), candle("D", 1, 4), candle("D", 3, 8), candle("E", 3, 8), candle(None, 0, 8)]
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in
           return_correlations(spark.createDataFrame(rows, CANDLES), "2024-01-01 05:00:00", 1).collect()}
    # returns by hour 1 to 4: A and B 1, 0, -0.5, 0; C 0, 0, 0, 0; D from hour 2: 0, 1, 0; E in hour 4 alone
    assert {pair: hours for pair, (hours, _) in got.items()} == {
        ("A", "B"): 4, ("A", "C"): 4, ("B", "C"): 4, ("A", "D"): 3, ("B", "D"): 3, ("C", "D"): 3}
    assert got["A", "B"][1] == pytest.approx(1) and got["A", "D"][1] == pytest.approx(-1)
    assert got["A", "C"][1] is None and got["C", "D"][1] is None


def test_alerts_stay_as_they_were_raised(spark, scratch):
    store, forecasts = TradeStore(spark, scratch), spark.createDataFrame([], PRICE_FORECASTS)
    store.merge(bronze(spark, [trade("a", at(0), 1, 10, 1), trade("b", at(1), 2, 10, 1, symbol=None, side="Sell")]), 0)
    raise_alerts(store, forecasts, "2024-01-01 10:30:00")
    first = {tuple(r) for r in read_alerts(store).collect()}
    assert {(kind, symbol) for kind, symbol, *_ in first} == {
        ("stale_symbols", "AAAUSDT"), ("imbalance_alerts", "AAAUSDT"), ("imbalance_alerts", None)}
    store.merge(bronze(spark, [trade("c", at(2), 3, 10, 1, side="Sell", ingested=at(40))]), 1)  # evens out the imbalance
    for _ in range(2):
        raise_alerts(store, forecasts, "2024-01-01 11:00:00")
    second = [tuple(r) for r in read_alerts(store).collect()]
    assert first < set(second) and len(second) == len(set(second))
    assert {(r[0], r[4].hour) for r in set(second) - first} == {("stale_symbols", 11), ("lag_alerts", 11)}


def test_changes_of_one_batch_are_read_without_a_shuffle(spark):
    from datetime import datetime
    from tickline.plans.change_feed import CHANGE_IMAGES, read_changes
    row = lambda price: ("X", price, 1.0, price, "BUY", datetime(2024, 1, 1), 1, False)
    images = [("a", datetime(2024, 1, 1), None, row(1.0), 0), ("a", datetime(2024, 1, 2), row(1.0), row(2.0), 0)]
    later = [("a", datetime(2024, 1, 2), row(2.0), None, 1), ("b", datetime(2024, 1, 3), None, row(3.0), 1)]
    read = lambda rows: read_changes(spark.createDataFrame(rows, CHANGE_IMAGES))
    plan = spark._jvm.PythonSQLUtils.explainString(read(images)._jdf.queryExecution(), "simple")
    assert "Exchange" not in plan
    assert sorted((r.trade_id, r.changed_at.day, r.change) for r in read(images + later).collect()) == [
        ("a", 1, "insert"), ("a", 2, "delete"), ("b", 3, "insert")]
