-- uses: candles
SELECT * FROM (
    SELECT symbol, time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') AS ts, 'History' AS series,
           last(close_price ORDER BY window_start) AS price, CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
    FROM candles
    WHERE volume > 0 AND trade_count > 0 AND time_bucket(INTERVAL '15 minutes', window_start, TIMESTAMP '1970-01-01') >= TIMESTAMP '2025-03-24 00:00:00'
    GROUP BY 1, 2
    UNION ALL
    SELECT symbol, ds, 'Forecast', y_forecast, y_lower, y_upper FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) f
    WHERE y_forecast IS NOT NULL AND y_forecast > 0
) u ORDER BY ts, symbol NULLS FIRST, series
