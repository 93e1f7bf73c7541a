"""DataFrame -> DataFrame operators: typing, deduplication, rules, candles, forecasts,
change feeds, trailing windows and percentiles."""
