-- uses: candles
WITH tl AS (
    SELECT window_start AS ts, symbol, close_price AS p, 'History' AS series
    FROM candles WHERE window_start >= TIMESTAMP '2025-03-24 00:00:00'
    UNION ALL
    SELECT make_timestamp(epoch_us(ds)), symbol, y_forecast, 'Forecast' FROM price_forecasts WHERE y_forecast IS NOT NULL
)
SELECT symbol, series, time_bucket(INTERVAL '15 minutes', ts, TIMESTAMP '1970-01-01') AS ts_15m,
       avg(p) AS price, last(p ORDER BY ts) AS price_last, CAST(count(*) AS BIGINT) AS points
FROM tl GROUP BY ALL
