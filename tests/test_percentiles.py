"""Exact percentiles from value histograms, and approximate lag percentiles."""

import math
import os
import random

import numpy as np
from pyspark.sql import functions as F

from tickline import catalog
from tickline.operators.percentiles import exact_percentiles


def test_exact_percentiles_match_numpy_with_a_hot_group(spark):
    rnd = random.Random(7)
    rows = [("hot", rnd.randint(-50, 3000)) for _ in range(3000)]
    rows += [(f"g{i % 5}", rnd.randint(0, 40)) for i in range(200)]
    rows += [("single", 42), (None, 5), (None, 9)]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: r for r in exact_percentiles(df, ["k"], "v", {"p10": 0.1, "p50": 0.5, "p95": 0.95}).collect()}
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    for k, vals in groups.items():
        for name, p in [("p10", 0.1), ("p50", 0.5), ("p95", 0.95)]:
            assert math.isclose(got[k][name], float(np.percentile(vals, p * 100)), rel_tol=1e-12, abs_tol=1e-9)
        assert got[k]["n"] == len(vals) and got[k]["max"] == max(vals) and got[k]["min"] == min(vals)


def test_approximate_lag_percentiles_are_within_rank_error(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    approx = catalog.lag_percentiles(spark, tables)
    lags = catalog.realtime_trades(spark, tables).withColumn("date", F.to_date("ingested_ts"))
    groups = {}
    for r in lags.select("symbol", "date", "lag_ms").collect():
        groups.setdefault((r["symbol"], r["date"]), []).append(r["lag_ms"])
    rows = approx.collect()
    assert len(rows) == len(groups)
    for r in rows:
        vals = sorted(groups[(r["symbol"], r["date"])])
        n = len(vals)
        assert r["trades"] == n
        for name, p in [("p50_lag_ms", 0.5), ("p95_lag_ms", 0.95), ("p99_lag_ms", 0.99)]:
            v = r[name]
            assert v in vals
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9
