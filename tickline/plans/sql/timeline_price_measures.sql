-- uses: candles
WITH tl AS (
    SELECT window_start AS ts, symbol, close_price AS p, CAST(NULL AS DOUBLE) AS lo, CAST(NULL AS DOUBLE) AS hi,
           'History' AS series
    FROM candles WHERE window_start >= TIMESTAMP '2025-03-24 00:00:00'
    UNION ALL
    SELECT ds, symbol, y_forecast, y_lower, y_upper, 'Forecast' FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) f WHERE y_forecast IS NOT NULL
)
SELECT symbol, series, time_bucket(INTERVAL '4 hours', ts, TIMESTAMP '1970-01-01') AS ts_4h,
       avg(p) AS price, first(p ORDER BY ts) AS price_first, last(p ORDER BY ts) AS price_last,
       min(p) AS price_min, max(p) AS price_max,
       (last(p ORDER BY ts) - first(p ORDER BY ts)) / nullif(first(p ORDER BY ts), 0) * 100 AS change_pct,
       last(p ORDER BY ts) - first(p ORDER BY ts) AS change_abs,
       (max(p) - min(p)) / nullif(min(p), 0) * 100 AS range_pct,
       stddev_samp(p) AS price_stddev, stddev_samp(p) / nullif(avg(p), 0) * 100 AS price_cv_pct,
       CASE WHEN last(p ORDER BY ts) > first(p ORDER BY ts) THEN 'Up'
            WHEN last(p ORDER BY ts) < first(p ORDER BY ts) THEN 'Down' ELSE 'Flat' END AS direction,
       CAST(count(*) AS BIGINT) AS points,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 3.6e9 AS span_hours,
       (last(p ORDER BY ts) - first(p ORDER BY ts)) / nullif((epoch_us(max(ts)) - epoch_us(min(ts))) / 3.6e9, 0) AS momentum_per_hour
FROM tl GROUP BY ALL
