"""Epoch-aligned buckets, UTC calendar fields, sessions and forecast horizon buckets."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tickline.functions.timebuckets import (market_session, time_bucket, utc_date, utc_hour, utc_weekday,
                                            weekday_name)
from tickline.plans.forecast_view import horizon_bucket


def test_calendar_fields_match_python(spark):
    rnd = random.Random(3)
    base = datetime(2024, 10, 26, tzinfo=timezone.utc)
    instants = [base + timedelta(seconds=rnd.randint(0, 86400 * 10), microseconds=rnd.randint(0, 999999))
                for _ in range(300)]
    spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
    try:
        df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
        rows = df.select("ts", F.unix_micros(time_bucket("ts", 1200)).alias("b20"), utc_date("ts").alias("d"),
                         utc_hour("ts").alias("h"), utc_weekday("ts").alias("w"),
                         market_session("ts").alias("s"), weekday_name(utc_weekday("ts")).alias("n")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for r, t in zip(rows, instants):
        us = int((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
        assert r["b20"] == us - us % (1200 * 10**6)
        assert r["d"] == t.date() and r["h"] == t.hour
        assert r["w"] == (t.isoweekday() % 7) + 1
        assert r["n"] == t.strftime("%A")
        assert r["s"] == ("Asia" if t.hour < 8 else "Europe" if t.hour < 16 else "Americas")


def test_session_edges(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, h, 59, tzinfo=timezone.utc),) for h in (7, 8, 15, 16)], "ts timestamp")
    assert [r[0] for r in df.select(market_session("ts")).collect()] == ["Asia", "Europe", "Europe", "Americas"]


def test_horizon_bucket_edges(spark):
    df = spark.createDataFrame([(m,) for m in (1380, 1379, 1200, 1199, 720, 719)], "m long")
    got = [r[0] for r in df.select(horizon_bucket(F.col("m"))).collect()]
    assert got == ["0-1h", "1-4h", "1-4h", "4-12h", "4-12h", "12-24h"]
