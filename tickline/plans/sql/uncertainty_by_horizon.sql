WITH f AS (
    SELECT *, (epoch_us((SELECT max(ds) FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) a)) - epoch_us(ds)) // 60000000 AS m
    FROM (SELECT make_timestamp(epoch_us(ds)) AS ds, symbol, y_forecast, y_lower, y_upper FROM price_forecasts) b
    WHERE y_forecast IS NOT NULL AND y_forecast > 0
), fb AS (SELECT *, CASE WHEN m >= 1380 THEN '0-1h' WHEN m >= 1200 THEN '1-4h' WHEN m >= 720 THEN '4-12h' ELSE '12-24h' END AS horizon_bucket FROM f)
SELECT symbol, horizon_bucket,
       CAST(CASE horizon_bucket WHEN '0-1h' THEN 1 WHEN '1-4h' THEN 2 WHEN '4-12h' THEN 3 ELSE 4 END AS INTEGER) AS order_key,
       avg((y_upper - y_lower) / nullif(y_forecast, 0) * 100) AS mean_width_pct,
       max((y_upper - y_lower) / nullif(y_forecast, 0) * 100) AS max_width_pct
FROM fb GROUP BY symbol, horizon_bucket
ORDER BY symbol NULLS FIRST, order_key
