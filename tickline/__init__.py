"""tickline: market-trade analytics on Spark.

Landed exchange trades become typed, deduplicated and validated silver trades, then
1-minute OHLCV and order-flow candles, price forecasts with prediction intervals, and
dashboard datasets answered through metric views, all with the DataFrame and
Structured Streaming APIs.
"""

__version__ = "0.1.0"
