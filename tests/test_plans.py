"""Physical plans: filters reach the scan, no Python evaluation, no Cartesian products."""

import os

from tickline import catalog


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_lookback_prunes_partitions_and_row_groups(spark, data_root):
    plan = _plan(catalog.kpis_24h(spark, os.path.join(data_root, "sf0.01")))
    assert "PartitionFilters: [isnotnull(date" in plan and "(date#" in plan
    assert "GreaterThanOrEqual(window_start,2025-03-30 00:00:00.0)" in plan


def test_time_range_read_prunes_dates(spark, data_root):
    plan = _plan(catalog.trades_time_range(spark, os.path.join(data_root, "sf0.01")))
    assert "PartitionFilters: [isnotnull(date" in plan and "LessThan(trade_ts" in plan


def test_default_paths_stay_in_the_jvm(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    for name in ["candles_1m", "kpis_24h", "rolling_summary", "session_drilldown", "forecast_refresh",
                 "hourly_with_instrument", "lag_alerts", "instrument_history", "timeline_price_measures"]:
        plan = _plan(getattr(catalog, name)(spark, tables))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan, (name, bad)


def test_forecast_back_test_prunes_candle_dates_dynamically(spark, data_root):
    plan = _plan(catalog.forecast_accuracy(spark, os.path.join(data_root, "sf0.01")))
    assert "dynamicpruningexpression(date" in plan


def test_last_trade_lookup_reads_only_the_dates_of_last_trades(spark, data_root):
    plan = _plan(catalog.stale_symbols(spark, os.path.join(data_root, "sf0.01")))
    assert "PartitionFilters: [date#" in plan and " INSET " in plan


def test_hot_keys_are_reduced_before_the_shuffle(spark, data_root):
    from tickline.operators.candles import build_candles
    from tickline.plans.silver import build_silver, latest_versions
    from tickline.plans.warehouse import TradeWarehouse
    bronze = TradeWarehouse(spark, os.path.join(data_root, "sf0.01")).bronze()
    for df, partial in ((latest_versions(bronze), "partial_max_by"),
                        (build_candles(build_silver(bronze)), "partial_min_by")):
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "simple")
        assert partial in plan
        assert plan.index(partial) > plan.index("Exchange hashpartitioning")  # below the exchange


def test_deduplication_shuffles_no_derived_columns(spark):
    from helpers import bronze, trade
    from tickline.plans.silver import latest_versions
    latest = latest_versions(bronze(spark, [trade("a", "2024-01-01 10:00:01", 1, 10, 1)]))
    plan = spark._jvm.PythonSQLUtils.explainString(latest._jdf.queryExecution(), "simple")
    moved = plan[plan.index("Exchange hashpartitioning"):]
    assert "partial_max_by" in moved and "notional_usd" not in moved and "trade_ts" not in moved
    assert latest.first().notional_usd == latest.first().price * latest.first().quantity
