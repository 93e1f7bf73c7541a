-- uses: candles
WITH f AS (SELECT make_timestamp(epoch_us(ds)) AS ts, symbol, y_forecast AS p FROM price_forecasts WHERE y_forecast IS NOT NULL),
points AS (
    SELECT 'intraday' AS view, 'History' AS series, window_start AS ts, symbol, close_price AS p FROM candles
    WHERE volume > 0 AND trade_count > 0
    UNION ALL SELECT 'forecast', 'Forecast', ts, symbol, p FROM f WHERE p > 0
    UNION ALL SELECT 'timeline', 'History', window_start, symbol, close_price FROM candles
    WHERE window_start >= TIMESTAMP '2025-03-24 00:00:00'
    UNION ALL SELECT 'timeline', 'Forecast', ts, symbol, p FROM f
), grains AS (
    SELECT * FROM (VALUES ('5m', 300, true, false), ('10m', 600, true, false), ('15m', 900, true, false), ('20m', 1200, true, false),
                          ('30m', 1800, true, true), ('1h', 3600, true, true), ('4h', 14400, true, true), ('date', 86400, true, true),
                          ('ts', 0, false, true)) g(grain, seconds, of_candles, of_points)
), bucketed AS (
    SELECT *, CASE WHEN seconds = 0 THEN ts
                   ELSE make_timestamp(epoch_us(ts) - epoch_us(ts) % (CAST(seconds AS BIGINT) * 1000000)) END AS bucket_start
    FROM points JOIN grains ON CASE WHEN view = 'intraday' THEN of_candles ELSE of_points END
)
SELECT view, series, grain, symbol, bucket_start,
       CASE WHEN view = 'intraday' THEN last(p ORDER BY ts) ELSE avg(p) END AS price, CAST(count(*) AS BIGINT) AS points
FROM bucketed GROUP BY view, series, grain, symbol, bucket_start
