-- uses: candles
WITH tl AS (
    SELECT window_start AS ts, symbol, close_price AS p, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi,
           'History' AS series
    FROM candles WHERE window_start >= TIMESTAMP '2025-03-24 00:00:00'
    UNION ALL
    SELECT ds, symbol, y_forecast, y_lower, y_upper, 'Forecast' FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) f WHERE y_forecast IS NOT NULL
)
SELECT symbol, series, CAST(ts AS DATE) AS date, avg(lo) AS lower_bound, avg(hi) AS upper_bound,
       avg(hi - lo) AS band_width, avg((hi - lo) / nullif(p, 0)) * 100 AS band_width_pct,
       avg(hi) IS NOT NULL AS has_interval
FROM tl GROUP BY ALL
