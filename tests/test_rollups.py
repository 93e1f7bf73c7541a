"""Jobs that answer from parts: view grains, hourly lag summaries, taker orders, feed comparison."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tickline import catalog
from tickline.operators.asof import latest_before
from tickline.plans.lag_rollup import lag_over_spans, lag_summaries


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_points_add_up_to_the_same_total_at_every_grain(spark, data_root, tables):
    lines = catalog.metric_view_grains(spark, os.path.join(data_root, tables))
    totals = lines.groupBy("view", "series", "symbol", "grain").agg(F.sum("points").alias("n"))
    assert totals.groupBy("view", "series", "symbol").agg(F.countDistinct("n").alias("kinds")).where("kinds > 1").count() == 0
    assert totals.select("view", "grain").distinct().count() == 18


def test_labels_survive_the_query(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for job in (catalog.metric_view_grains, catalog.timeline_hourly):
        about = {f.name: f.metadata for f in job(spark, tables).schema}
        assert about["price"]["label"] == "Price (USD)" and about["price"]["format"] and "ticker" in about["symbol"]["synonyms"]
        assert about["series"]["synonyms"] and about["points"]["label"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lag_percentiles_of_merged_hours_keep_their_rank_error(spark, data_root, tables):
    tables = os.path.join(data_root, tables)
    lags = catalog.realtime_trades(spark, tables).select("symbol", "ingested_ts", "lag_ms").toPandas()
    got = catalog.lag_rollup(spark, tables).collect()
    assert {r.span_days for r in got} == {1, 7, 28}
    end = lags.ingested_ts.dt.normalize().max().replace(year=2025, month=3, day=31)
    for r in got:
        rows = lags[(lags.symbol == r.symbol) if r.symbol is not None else lags.symbol.isna()]
        age = (end - rows.ingested_ts).dt.total_seconds()
        values = sorted(rows.lag_ms[(age > 0) & (age <= r.span_days * 86400)])
        assert r.trades == len(values) and r.max_lag_ms == values[-1]
        for p, value in ((0.5, r.p50_lag_ms), (0.95, r.p95_lag_ms), (0.99, r.p99_lag_ms)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            off = min(abs(i - math.ceil(p * len(values))) for i in ranks)
            assert off <= max(1, 0.01 * len(values)), r


def test_lag_spans_end_on_a_full_hour(spark, data_root):
    with pytest.raises(ValueError, match="full hour"):
        lag_over_spans(lag_summaries(catalog.silver_trades(spark, os.path.join(data_root, "sf0.001"))), "2025-03-30 00:30:00")


def test_latest_before_equals_a_plain_search(spark):
    import random
    rng = random.Random(5)
    others = [(rng.choice(["a", "b", None]), rng.randrange(-40, 200), rng.randrange(3), float(i)) for i in range(300)]
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), rng.randrange(-60, 260)) for i in range(400)]
    got = latest_before(spark.createDataFrame(rows, "id int, k string, t long"),
                        spark.createDataFrame(others, "k string, t long, seq int, v double"),
                        key="k", time="t", order=["seq", "v"], value="v", within=7, out="found")
    expected = {}
    for i, k, t in rows:
        fit = [(time, seq, v) for key, time, seq, v in others if k is not None and key == k and t - 7 <= time <= t]
        expected[i] = max(fit)[2] if fit else None
    assert got.columns == ["id", "k", "t", "found"] and {r.id: r.found for r in got.collect()} == expected
    assert got.count() == len(rows)
