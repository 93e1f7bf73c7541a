"""Named jobs over a folder of landed tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet dataset per landed table (``bronze_trades.parquet``,
``price_forecasts.parquet``, ...). Derived tables (latest trade versions, 1-minute
candles) are built once per snapshot of the landed files in the session's checkpoint
folder and reused by every analysis. Jobs that look back do so from ``as_of`` and leave out
later trades; it defaults to the replay clock of the landed data set, so pass it for live use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .operators.candles import rollup_candles
from .operators.forecast import forecast_close
from .operators.orders import taker_orders as orders_of
from .operators.quality import expectation_report as rule_report, trade_rules
from .plans import analyses as A
from .plans import forecast_view as FV
from .plans import monitoring as M
from .plans import timeline as TL
from .plans.correlations import return_correlations as correlate_returns
from .plans.cross_feed import cross_feed_prices as compare_feeds
from .plans.grains import metric_view_grains as view_grains
from .plans.instruments import InstrumentStore, instrument_latest as current_instruments, trades_by_version
from .plans.lag_rollup import LAG_SUMMARIES, lag_over_spans, lag_summaries
from .plans.lookback import DEFAULT_AS_OF
from .plans.refresh import TradeStore, run_cycle
from .plans.restatements import candle_restatements as restated_candles
from .plans.silver import build_silver, realtime_trades as _realtime, silver_from_latest
from .plans.warehouse import TradeWarehouse
from .schemas import (BRONZE_TRADES, CANDLES, FORECAST_COLUMNS, FORECAST_FIELDS, SILVER_COLUMNS,
                      SILVER_TRADES, TYPED_COLUMNS)
from .session import new_run_dir
from .sources.feed import REJECTS, alt_feed_to_bronze
from .sources.storage import read_landed, read_stored, read_time_range, write_time_ordered
from .streaming.candles import start_candle_stream
from .streaming.dedup import start_silver_stream
from .streaming.health import read_heartbeat, start_ingest_health
from .streaming.ingest import ingest_alt_feed as start_alt_feed, ingest_feed as start_feed

#: Run time of the landed forecast, the origin its lead times are measured from.
FORECAST_ORIGIN = "2025-03-30 00:00:00"

INSTRUMENT_ATTRIBUTES = ["status", "tick_size", "lot_size", "min_notional", "base_coin", "quote_coin"]


def _wh(spark: SparkSession, tables_dir: str) -> TradeWarehouse:
    return TradeWarehouse(spark, tables_dir)


def _candles(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    return _wh(spark, tables_dir).candles(as_of)


# ---- silver and candles -------------------------------------------------------------------

def silver_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trades: typed, one row per trade id, validated."""
    return _wh(spark, tables_dir).silver().select(*SILVER_COLUMNS)


def candles_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1-minute OHLCV and order-flow candles per symbol, stored by date in time order."""
    return _candles(spark, tables_dir).drop("date")


def realtime_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver trades with their ingest lag in milliseconds."""
    return _realtime(_wh(spark, tables_dir).silver())


def expectation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass and fail counts of each silver rule over the deduplicated trades.

    Read from the stored latest-version table, which keeps invalid winners, so the
    report needs no second deduplication of bronze.
    """
    return rule_report(_wh(spark, tables_dir).latest_trades(), trade_rules())


def strict_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver built in fail mode: a rule violation aborts the refresh, naming the rule,
    before anything is written."""
    store = TradeStore(spark, new_run_dir(spark, "strict_silver"), strict=True)
    store.refresh(_wh(spark, tables_dir).path("bronze_trades"))
    return store.silver()


def trades_time_range(spark: SparkSession, tables_dir: str, start: str = "2025-03-20 00:00:00",
                      end: str = "2025-03-21 00:00:00") -> DataFrame:
    """Silver trades with ``start <= trade_ts < end``, read from the date-partitioned store."""
    rows = read_time_range(spark, _wh(spark, tables_dir).latest_trades_path(), SILVER_TRADES, start, end,
                           "trade_ts")
    return silver_from_latest(rows).select(*TYPED_COLUMNS)


def materialize_rollup_15m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store 15-minute candles rolled up from the 1-minute table and read them back."""
    out = new_run_dir(spark, "candles_15m")
    write_time_ordered(rollup_candles(_candles(spark, tables_dir), 900), out, "window_start")
    return read_stored(spark, out, CANDLES).drop("date")


def forecast_refresh(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Overwrite the forecast table: 2 hours ahead from 14 days of 1-minute closes."""
    out = new_run_dir(spark, "forecast")
    fc = forecast_close(_candles(spark, tables_dir), as_of)
    write_time_ordered(fc, out, "ds")
    return read_stored(spark, out, T.StructType(FORECAST_FIELDS)).select(*FORECAST_COLUMNS)


# ---- analyses over the candles ------------------------------------------------------------

def candlestick_4h(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Four-hour OHLC candlesticks per symbol over the last 7 calendar days."""
    return A.candlestick(_candles(spark, tables_dir, as_of), as_of=as_of)


def price_vs_vwap(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hourly close, vwap and the close's percentage distance from vwap, last 3 days."""
    return A.price_vs_vwap(_candles(spark, tables_dir, as_of), as_of=as_of)


def period_returns(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Four-hour return (last close against first open) per symbol, last 7 days."""
    return A.period_returns(_candles(spark, tables_dir, as_of), as_of=as_of)


def volume_breakdown(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hourly buy, sell and total base volume per symbol for the last day."""
    return A.volume_breakdown(_candles(spark, tables_dir, as_of), as_of=as_of)


def quote_volume(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hourly quote-currency volume per symbol, last 7 days."""
    return A.quote_volume(_candles(spark, tables_dir, as_of), as_of=as_of)


def block_trade_activity(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hours that had block trades, with their count, quote volume and close, last 7 days."""
    return A.block_trade_activity(_candles(spark, tables_dir, as_of), as_of=as_of)


def trade_size(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hourly average trade size (base units) and trade count, last 7 days."""
    return A.trade_size(_candles(spark, tables_dir, as_of), as_of=as_of)


def trade_frequency(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hourly trades per minute and trade count, last 3 days."""
    return A.trade_frequency(_candles(spark, tables_dir, as_of), as_of=as_of)


def imbalance_series(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Taker imbalance per 15 minutes for the last day."""
    return A.imbalance_series(_candles(spark, tables_dir, as_of), as_of=as_of)


def cumulative_delta(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hourly buy-minus-sell volume and its running sum per symbol, last 7 days."""
    return A.cumulative_delta(_candles(spark, tables_dir, as_of), as_of=as_of)


def session_sentiment(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Imbalance, quote volume and block trades per market session, largest volume first, last 7 days."""
    return A.session_sentiment(_candles(spark, tables_dir, as_of), as_of=as_of)


def whale_watch(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hours with block trades, with quote volume, close and imbalance, last 7 days."""
    return A.whale_watch(_candles(spark, tables_dir, as_of), as_of=as_of)


def range_series(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Relative and absolute price range per 4 hours, last 7 days."""
    return A.range_series(_candles(spark, tables_dir, as_of), as_of=as_of)


def price_bands(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hourly high, low and vwap, last 3 days."""
    return A.price_bands(_candles(spark, tables_dir, as_of), as_of=as_of)


def session_volatility(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Daily-session range: mean, greatest and least per market session, and total quote volume, last 30 days."""
    return A.session_volatility(_candles(spark, tables_dir, as_of), as_of=as_of)


def volume_vs_volatility(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Hourly (quote volume, relative range) pairs for a scatter plot, last 30 days."""
    return A.volume_vs_volatility(_candles(spark, tables_dir, as_of), as_of=as_of)


def hour_weekday_heatmap(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Total quote volume and mean hourly range per hour of day and weekday, last 30 days."""
    return A.hour_weekday_heatmap(_candles(spark, tables_dir, as_of), as_of=as_of)


def session_performance(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Mean daily-session return, total quote volume and number of periods per session, last 30 days."""
    return A.session_performance(_candles(spark, tables_dir, as_of), as_of=as_of)


def intraday_seasonality(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Mean hourly quote volume, range and trade count per hour of day, last 30 days."""
    return A.intraday_seasonality(_candles(spark, tables_dir, as_of), as_of=as_of)


def weekday_trend(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Mean daily return and total quote volume per weekday, last 90 days."""
    return A.weekday_trend(_candles(spark, tables_dir, as_of), as_of=as_of)


def kpis_24h(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """The dashboard KPI row: last price, 24-hour return, quote volume, buy and sell pressure, trades."""
    return A.kpis_24h(_candles(spark, tables_dir, as_of), as_of=as_of)


def buy_sell_flow(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Buy, sell and net flow per 15 minutes over the last 24 hours."""
    return A.buy_sell_flow(_candles(spark, tables_dir, as_of), as_of=as_of)


def flow_date_range(spark, tables_dir, start: str = "2025-03-10", end: str = "2025-03-12"):
    """Buy, sell and net flow per 15 minutes over a chosen range of UTC dates."""
    return A.buy_sell_flow(_candles(spark, tables_dir), start=start, end=end)


def rolling_summary(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Per trailing window of 5-minute bars: lowest open, highest close, change, volume, outcome."""
    wh = _wh(spark, tables_dir)
    return A.rolling_summary(wh.candles(as_of), wh.read("trailing_windows"), as_of=as_of)


def rolling_summary_first_last(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Per trailing window of 5-minute bars: first open, last close, true change, volume, outcome."""
    wh = _wh(spark, tables_dir)
    return A.rolling_summary(wh.candles(as_of), wh.read("trailing_windows"), endpoints="first_last", as_of=as_of)


def window_summary(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """The trailing hour's true open and close, return, base volume and candle type."""
    return A.window_summary(_candles(spark, tables_dir, as_of), as_of=as_of)


def kpi_current_price(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Close of the latest 15-minute bucket within the last hour."""
    return A.kpi_current_price(_candles(spark, tables_dir, as_of), as_of=as_of)


def kpi_change_24h(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Change from the first 15-minute open to the last 15-minute close of the last 24 hours."""
    return A.kpi_change_24h(_candles(spark, tables_dir, as_of), as_of=as_of)


def kpi_volume_24h(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Quote volume over the last 24 hours."""
    return A.kpi_volume_24h(_candles(spark, tables_dir, as_of), as_of=as_of)


def kpi_sentiment(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Taker imbalance over the last hour."""
    return A.kpi_sentiment(_candles(spark, tables_dir, as_of), as_of=as_of)


def kpi_trades_24h(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Number of valid trades over the last 24 hours."""
    return A.kpi_trades_24h(_candles(spark, tables_dir, as_of), as_of=as_of)


def kpi_volatility_24h(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Mean 15-minute relative range over the last 24 hours, and the number of buckets."""
    return A.kpi_volatility_24h(_candles(spark, tables_dir, as_of), as_of=as_of)


def kpi_blocks_24h(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Number of block trades over the last 24 hours."""
    return A.kpi_blocks_24h(_candles(spark, tables_dir, as_of), as_of=as_of)


def ohlcv_multi_grain(spark, tables_dir):
    """OHLCV bars at 5, 10, 15, 20, 30, 60 and 240 minutes in one pass over the candles."""
    return A.ohlcv_multi_grain(_candles(spark, tables_dir))


def session_drilldown(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Quote volume, trades and imbalance per hour, per market session and in total, last 7 days."""
    return A.session_drilldown(_candles(spark, tables_dir, as_of), as_of=as_of)


def session_filtered_volume(spark, tables_dir):
    """Daily quote volume, whole and per market session (filtered measures)."""
    return A.session_filtered_volume(_candles(spark, tables_dir))


def close_percentiles(spark, tables_dir):
    """Daily 10th, 50th and 90th percentile of the 1-minute close."""
    return A.close_percentiles(_candles(spark, tables_dir))


def intraday_price_measures(spark, tables_dir):
    """Hourly price measures of the intraday view: OHLC, mid, vwap, range, return, dispersion."""
    return A.intraday_price_measures(_candles(spark, tables_dir))


def intraday_flow_measures(spark, tables_dir):
    """Hourly volume, order-flow and activity measures of the intraday view."""
    return A.intraday_flow_measures(_candles(spark, tables_dir))


def intraday_shape_measures(spark, tables_dir):
    """Four-hour candle shape: body, wicks, type, efficiency and distance from vwap."""
    return A.intraday_shape_measures(_candles(spark, tables_dir))


def hourly_with_instrument(spark, tables_dir):
    """Hourly close and quote volume joined to each instrument's current reference data."""
    wh = _wh(spark, tables_dir)
    return A.hourly_with_instrument(wh.candles(), current_instruments(wh.read("instrument_changes")))


def return_correlations(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Correlation of hourly returns between every two symbols, last 30 days."""
    return correlate_returns(_candles(spark, tables_dir, as_of), as_of)


# ---- forecasts and the timeline ---------------------------------------------------------

def forecast_level_measures(spark, tables_dir):
    """Forecast levels and interval width per symbol and horizon bucket."""
    return FV.forecast_level_measures(_wh(spark, tables_dir).forecasts())


def forecast_change_measures(spark, tables_dir):
    """Forecast change, trend, spread, risk asymmetry and span per symbol."""
    return FV.forecast_change_measures(_wh(spark, tables_dir).forecasts())


def forecast_cone(spark, tables_dir):
    """Hourly mean forecast with its mean lower and upper bound."""
    return FV.forecast_cone(_wh(spark, tables_dir).forecasts())


def forecast_spread(spark, tables_dir):
    """Hourly absolute interval width and mean forecast."""
    return FV.forecast_spread(_wh(spark, tables_dir).forecasts())


def forecast_direction(spark, tables_dir):
    """Expected change from the first to the last forecast point, labelled Up, Down or Sideways."""
    return FV.forecast_direction(_wh(spark, tables_dir).forecasts())


def uncertainty_by_horizon(spark, tables_dir):
    """Mean and greatest relative interval width per horizon bucket, nearest first."""
    return FV.uncertainty_by_horizon(_wh(spark, tables_dir).forecasts())


def kpi_forecast_1h(spark, tables_dir):
    """Forecast price and relative uncertainty in the nearest horizon bucket."""
    return FV.kpi_forecast_1h(_wh(spark, tables_dir).forecasts())


def timeline_15m(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Mean and last price per series and true 15-minute bucket over history followed by forecast."""
    wh = _wh(spark, tables_dir)
    return TL.timeline_15m(wh.candles(as_of), wh.forecasts(), as_of=as_of)


def forecast_lead_measures(spark, tables_dir, origin: str = FORECAST_ORIGIN):
    """Forecast level and uncertainty per lead time from the forecast's run."""
    return FV.forecast_lead_measures(_wh(spark, tables_dir).forecasts(), origin)


def timeline_price_measures(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Price measures per series and 4-hour bucket over history followed by forecast."""
    wh = _wh(spark, tables_dir)
    return TL.timeline_price_measures(wh.candles(as_of), wh.forecasts(), as_of=as_of)


def timeline_band_measures(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Daily confidence-band measures per series over history followed by forecast."""
    wh = _wh(spark, tables_dir)
    return TL.timeline_band_measures(wh.candles(as_of), wh.forecasts(), as_of=as_of)


def timeline_hourly(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Mean price and point count per series and hour over history followed by forecast."""
    wh = _wh(spark, tables_dir)
    return TL.timeline_hourly(wh.candles(as_of), wh.forecasts(), as_of=as_of)


def price_history_and_forecast(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """The dashboard line: 15-minute closes of the last 7 days, then every forecast point."""
    wh = _wh(spark, tables_dir)
    return TL.price_history_and_forecast(wh.candles(as_of), wh.forecasts(), as_of=as_of)


def timeline_date_range(spark, tables_dir, start: str | None = "2025-03-29", end: str | None = "2025-03-30"):
    """The dashboard line over a chosen range of UTC dates, for history and forecast alike."""
    wh = _wh(spark, tables_dir)
    return TL.price_history_and_forecast(wh.candles(), wh.forecasts(), start=start, end=end)


# ---- monitoring ------------------------------------------------------------------------------

def stale_symbols(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Symbols whose last trade is more than five minutes before as_of."""
    wh = _wh(spark, tables_dir)
    return M.stale_symbols(wh.silver(), candles=wh.candles(), as_of=as_of)


def lag_alerts(spark, tables_dir):
    """Symbol-hours of arrival time whose exact 95th-percentile ingest lag exceeds 5 seconds."""
    return M.lag_alerts(_wh(spark, tables_dir).silver())


def lag_percentiles(spark, tables_dir):
    """Approximate daily 50th, 95th and 99th percentile ingest lag per symbol."""
    return M.lag_percentiles(_wh(spark, tables_dir).silver())


def lag_rollup(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Ingest-lag percentiles per symbol over the last day, week and four weeks, from stored hourly summaries."""
    out = new_run_dir(spark, "lag_summaries")
    write_time_ordered(lag_summaries(_wh(spark, tables_dir).silver()), out, "hour")
    return lag_over_spans(read_stored(spark, out, LAG_SUMMARIES), as_of)


def taker_orders(spark, tables_dir):
    """Taker orders rebuilt from their fills, with their size and how far they moved the price."""
    return orders_of(_wh(spark, tables_dir).silver())


def cross_feed_prices(spark, tables_dir):
    """The second feed's prices against what the first feed showed at that moment, per symbol and day."""
    wh = _wh(spark, tables_dir)
    return compare_feeds(wh.silver(), build_silver(alt_feed_to_bronze(wh.read("alt_feed_trades"))))


def metric_view_grains(spark, tables_dir, as_of: str = DEFAULT_AS_OF):
    """Price line per symbol at every time grain of the three metric views."""
    wh = _wh(spark, tables_dir)
    return view_grains(wh.candles(), wh.forecasts(), as_of)


def candle_restatements(spark, tables_dir):
    """1-minute candles that changed after they were published, because trades came late or were revised."""
    return restated_candles(_wh(spark, tables_dir).bronze())


def forecast_accuracy(spark, tables_dir):
    """Back-test of landed forecasts against realised closes: MAE, RMSE, MAPE, coverage."""
    wh = _wh(spark, tables_dir)
    return M.forecast_accuracy(wh.forecasts(), wh.candles())


def forecast_backtest(spark, tables_dir, first: str = "2025-03-17", last: str = "2025-03-30"):
    """Walk-forward test of the two-hour forecast: errors and coverage per day and symbol."""
    return M.forecast_backtest(_candles(spark, tables_dir), first, last)


def interval_breaches(spark, tables_dir):
    """Realised closes that fell outside the forecast's interval."""
    wh = _wh(spark, tables_dir)
    return M.interval_breaches(wh.forecasts(), wh.candles())


def volume_spikes(spark, tables_dir):
    """15-minute buckets with quote volume above twice the mean of the preceding two hours."""
    return M.volume_spikes(_candles(spark, tables_dir))


def imbalance_alerts(spark, tables_dir):
    """15-minute buckets with taker imbalance beyond plus or minus 50%."""
    return M.imbalance_alerts(_candles(spark, tables_dir))


def block_trade_alerts(spark, tables_dir):
    """Hours with more than three block trades."""
    return M.block_trade_alerts(_candles(spark, tables_dir))


# ---- instrument reference data -------------------------------------------------------------

def _instrument_changes(spark, tables_dir) -> DataFrame:
    return _wh(spark, tables_dir).read("instrument_changes")


def _instrument_store(spark, tables_dir):
    store = InstrumentStore(spark, new_run_dir(spark, "instruments"))
    store.apply(_instrument_changes(spark, tables_dir))
    return store


def instrument_latest(spark, tables_dir):
    """Current reference data per instrument, upserted by symbol from the change feed."""
    return _instrument_store(spark, tables_dir).latest().select(
        "symbol", *INSTRUMENT_ATTRIBUTES, "changed_at")


def instrument_history(spark, tables_dir):
    """Versioned instrument history tracking status and tick size, merged by symbol."""
    return _instrument_store(spark, tables_dir).history().select(
        "symbol", *INSTRUMENT_ATTRIBUTES, "valid_from", "valid_to")


def trades_by_instrument_version(spark, tables_dir):
    """Trades per instrument version in force at their time, and those outside any listing."""
    return trades_by_version(silver_trades(spark, tables_dir), instrument_history(spark, tables_dir))


# ---- incremental refresh ----------------------------------------------------------------

def silver_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh a silver store from bronze (only files not yet merged) and return silver."""
    store = TradeStore(spark, new_run_dir(spark, "silver_refresh"))
    store.refresh(_wh(spark, tables_dir).path("bronze_trades"))
    return store.silver()


def silver_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inserts, updates and deletes of the silver trades, appended to a feed table as bronze is merged."""
    store = TradeStore(spark, new_run_dir(spark, "silver_change_feed"), change_feed=True)
    store.refresh(_wh(spark, tables_dir).path("bronze_trades"))
    return store.silver_changes()


def refresh_cycle(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                  root: str | None = None) -> DataFrame:
    """One scheduled run: bronze to silver, then candles, then the forecast.

    Returns the forecast table of this run. Have the scheduler run one at a time.
    """
    store = TradeStore(spark, root or new_run_dir(spark, "refresh_cycle"))
    return run_cycle(store, _wh(spark, tables_dir).path("bronze_trades"), as_of).select(*FORECAST_COLUMNS)


def two_feed_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver from one bronze table that both feeds land in, each with its own restartable stream."""
    wh, run = _wh(spark, tables_dir), new_run_dir(spark, "two_feeds")
    bronze = f"{run}/bronze"
    start_feed(spark, wh.path("feed_frames"), bronze, f"{run}/rejects", f"{run}/_frames").awaitTermination()
    start_alt_feed(spark, wh.path("alt_feed_trades"), bronze, f"{run}/_alt").awaitTermination()
    store = TradeStore(spark, f"{run}/store")
    store.refresh(bronze)
    return store.silver()


# ---- streams ------------------------------------------------------------------------------------

def ingest_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the landed feed frames into bronze rows with a restartable stream."""
    run = new_run_dir(spark, "ingest_feed")
    start_feed(spark, _wh(spark, tables_dir).path("feed_frames"), f"{run}/bronze", f"{run}/rejects",
          f"{run}/_checkpoint").awaitTermination()
    return read_landed(spark, f"{run}/bronze", BRONZE_TRADES)


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed ingest's quarantine: malformed frames and unusable trade items, with the
    frame id, arrival time, reason and the text as sent."""
    run = new_run_dir(spark, "ingest_rejects")
    start_feed(spark, _wh(spark, tables_dir).path("feed_frames"), f"{run}/bronze", f"{run}/rejects",
               f"{run}/_checkpoint").awaitTermination()
    return read_landed(spark, f"{run}/rejects", REJECTS)


def ingest_alt_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the second feed layout onto bronze and append it, as a restartable stream."""
    run = new_run_dir(spark, "ingest_alt_feed")
    start_alt_feed(spark, _wh(spark, tables_dir).path("alt_feed_trades"), f"{run}/bronze",
          f"{run}/_checkpoint").awaitTermination()
    return read_landed(spark, f"{run}/bronze", BRONZE_TRADES)


def silver_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming silver: first arrival of each trade id wins under a 5-minute watermark."""
    run = new_run_dir(spark, "silver_stream")
    start_silver_stream(spark, _wh(spark, tables_dir).path("bronze_trades"), f"{run}/silver",
                        f"{run}/_checkpoint").awaitTermination()
    return spark.read.schema(SILVER_TRADES).parquet(f"{run}/silver")


def stream_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming 1-minute candles, each emitted once its window has closed."""
    run = new_run_dir(spark, "stream_candles")
    start_candle_stream(spark, _wh(spark, tables_dir).path("bronze_trades"), f"{run}/candles",
                        f"{run}/_checkpoint").awaitTermination()
    return spark.read.schema(CANDLES).parquet(f"{run}/candles")


def ingest_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute ingest heartbeat from bronze read as a stream."""
    run = new_run_dir(spark, "ingest_health")
    start_ingest_health(spark, _wh(spark, tables_dir).path("bronze_trades"), f"{run}/health",
                        f"{run}/_checkpoint").awaitTermination()
    return read_heartbeat(spark, f"{run}/health")
